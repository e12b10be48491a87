"""Publishing one week into a store that holds others, and the adjusted report."""

from pyspark.sql import functions as F

from classpulse.config import DEFAULT_WINDOW, ScoringSettings
from classpulse.plans import modelling, publishing
from classpulse.plans.scoring import ScoringRun
from classpulse.sources.report_store import read_report, replace_report
from classpulse.sources.schemas import REPORT_SCHEMA
from tests.helpers import canonical


def test_publishing_a_week_twice_keeps_the_other_weeks(spark, small_dir, scratch):
    settings, store = ScoringSettings(replicates=4), f"{scratch}/report"
    old = [("class", 1, "1", "202612", week, None, "Flow", None, None, 5.0, 1.0, 0.0, 2.0, 2.0, 3, 15.0)
           for week in ("202652", DEFAULT_WINDOW.week_key)]
    replace_report(spark.createDataFrame(old, REPORT_SCHEMA), store)
    columns = REPORT_SCHEMA.fieldNames()
    first = canonical(publishing.performance_report_week(
        spark, small_dir, settings=settings, store=store).collect(), columns)
    second = canonical(publishing.performance_report_week(
        spark, small_dir, settings=settings, store=store).collect(), columns)
    assert first and first == second
    stored = read_report(spark, store, REPORT_SCHEMA)
    others = stored.where(F.col("week") != DEFAULT_WINDOW.week_key).collect()
    assert [tuple(r) for r in others] == [old[0]]
    assert stored.count() == len(first) + 1


def test_adjusted_report_has_the_groups_and_attendance_of_the_plain_one(spark, small_dir):
    plain = ScoringRun(spark, small_dir).full_fit_report
    adjusted = modelling.adjusted_weekly_report(spark, small_dir)
    same = [c for c in plain.columns if c not in ("mar", "mar_range")]
    assert canonical(adjusted.collect(), same) == canonical(plain.collect(), same)
    assert canonical(adjusted.collect(), ["mar"]) != canonical(plain.collect(), ["mar"])
