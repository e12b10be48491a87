"""Laws of the scoring stages on the smallest sample."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from classpulse.operators import bias
from classpulse.plans import modelling
from classpulse.plans.scoring import ScoringRun
from classpulse.session import shared_root
from classpulse.sources.readers import SessionTables
from classpulse.sources.report_store import EmptyReportError, read_report, replace_report
from classpulse.sources.schemas import CATALOG_SCHEMA, HOLIDAY_SCHEMA, REPORT_SCHEMA, RULES_SCHEMA
from tests.helpers import canonical, session_rows


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return ScoringRun(spark, small_dir)


def test_modelled_sessions_are_pruned_and_complete(run):
    modelled = run.modelled
    assert modelled.where(F.col("room_key").isNull()).count() == 0
    voted = {r["class_name"] for r in run.voted_out.collect()}
    assert modelled.where(F.col("class_name").isin(list(voted) or ["\0"])).count() == 0
    assert modelled.count() == modelled.select("session_id").distinct().count()


def test_strata_laws(run):
    total = run.modelled.agg(F.count("*").alias("n"), F.sum("head_count").alias("y")).first()
    strata = run.strata.agg(F.sum("sessions").alias("n"), F.sum("head_count_total").alias("y")).first()
    assert strata["n"] == total["n"]
    assert strata["y"] == pytest.approx(total["y"])


def test_residuals_sum_to_zero_by_month_and_cell(run):
    res = run.residuals
    for keys in (["month"], ["room_key", "hour_group", "weekday_group"]):
        sums = res.groupBy(*keys).agg(F.sum("residual").alias("r"), F.sum("head_count").alias("y"))
        for row in sums.where(F.col("y") > 0).collect():
            assert abs(row["r"]) < 1e-6 * max(1.0, row["y"])


def test_full_fit_report_totals_agree_across_grains(run):
    report = run.full_fit_report
    grains = {"classDetail": ["slot", "class_name", "class_type", "instructor"],
              "instructor": ["instructor"], "class": ["class_name"]}
    for kind, keys in grains.items():
        got = report.where(F.col("type") == kind).agg(F.sum("num_sessions")).first()[0]
        cond = F.col("branch_id").isNotNull()
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        assert got == run.modelled.where(cond).count()
    assert report.where(F.col("mar_range") < 0).count() == 0


def test_bootstrap_weights_sum_to_the_session_count(run):
    n = run.modelled.count()
    per_rep = run.weights.groupBy("replicate").agg(F.sum("weight").alias("s")).collect()
    assert len(per_rep) == run.settings.replicates
    assert {r["s"] for r in per_rep} == {n}


def test_weekly_scores_interval_is_ordered(run):
    scores = run.weekly_scores
    assert scores.where(F.col("mar_p05") > F.col("mar_p95") + 1e-9).count() == 0
    assert scores.where(F.col("mar_range") < 0).count() == 0
    full = run.full_fit_report.select("type", "branch_id", "week", "slot", "class_name",
                                      "class_type", "instructor", "num_sessions")
    assert scores.count() == full.count()


def test_gate_row_and_refit_report(run):
    gate = run.gate(run.weekly_scores).collect()
    assert len(gate) == 1
    grouped = run.grouped(run.weekly_scores)
    assert grouped.count() == run.modelled.count()
    adjusted = run.adjusted_bootstrap_report(grouped)
    assert adjusted.count() == run.weekly_scores.count()


def test_adjusted_refit_laws(run):
    grouped = run.grouped(run.full_fit_report)
    strata, model = run.adjusted_full(grouped)
    scored = model.expected(strata).withColumn("e", F.col("sessions") * F.col("expected"))
    for key in ("month", "adjustment_group"):
        for row in scored.groupBy(key).agg(F.sum("e").alias("e"),
                                           F.sum("head_count_total").alias("y")).collect():
            if row["y"] > 0:
                assert row["e"] == pytest.approx(row["y"], rel=1e-8)


def test_report_store_round_trip(spark, run, scratch):
    path = f"{scratch}/report"
    replace_report(run.weekly_scores, path)
    stored = read_report(spark, path, REPORT_SCHEMA)
    assert stored.count() == run.weekly_scores.count()
    with pytest.raises(EmptyReportError):
        replace_report(run.weekly_scores.where(F.lit(False)), path)
    assert read_report(spark, path, REPORT_SCHEMA).count() == stored.count()


def test_positive_ratio_counts_rows(run):
    detail = run.full_fit_report.where(F.col("type") == "classDetail")
    ratio = bias.positive_ratio(detail)
    assert ratio.agg(F.sum("detail_rows")).first()[0] == detail.count()


def test_week_grain_matches_session_totals(run):
    from classpulse.operators import report
    from classpulse.plans.scoring import MONTH
    from classpulse.operators.model import CELL
    expected = run.replicate_expected(run.bootstrap_fit, run.full_fit, run.strata, MONTH)
    weeks = report.weekly_report(run.modelled, expected, [*MONTH, *CELL], bootstrap=True,
                                 grains={"week": ["week"]})
    got = {r["week"]: r["num_sessions"] for r in weeks.collect()}
    want = {r["week"]: r["count"] for r in run.modelled.groupBy("week").count().collect()}
    assert got == want
    assert weeks.where(F.col("mar_p05") > F.col("mar_p95")).count() == 0


def test_both_gate_branches(spark, small_dir):
    from dataclasses import replace
    from fractions import Fraction
    from classpulse.config import DEFAULT_SETTINGS
    key = ["type", "branch_id", "week", "slot", "class_name", "class_type", "instructor"]
    opened = ScoringRun(spark, small_dir, settings=replace(DEFAULT_SETTINGS, gate_share=Fraction(0)))
    assert opened.gate(opened.weekly_scores).first()["refit"]
    refit = opened.performance_report
    assert refit.count() == opened.weekly_scores.count()
    assert refit.select(*key, "num_sessions").exceptAll(
        opened.weekly_scores.select(*key, "num_sessions")).count() == 0
    closed = ScoringRun(spark, small_dir, settings=replace(DEFAULT_SETTINGS, gate_share=Fraction(2)))
    assert not closed.gate(closed.weekly_scores).first()["refit"]
    assert closed.performance_report.exceptAll(closed.weekly_scores).count() == 0


def test_interval_and_range_equal_those_of_the_report(spark, small_dir):
    keys = ["type", "branch_id", "month", "week", "slot", "class_name", "class_type", "instructor"]
    scores = modelling.weekly_scores(spark, small_dir).toPandas()
    for job, values in ((modelling.residual_interval, ["mar_p05", "mar_p95"]),
                        (modelling.residual_range, ["mar_range"])):
        rows = job(spark, small_dir)
        assert rows.columns == keys + values
        assert canonical(rows.toPandas(), keys + values) == canonical(scores, keys + values)


def test_stored_stages_take_little_room(spark):
    def held():
        root = shared_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(root) for f in files)

    one = session_rows(spark, [{"start_time": datetime(2026, 12, 8, 9), "end_time": datetime(2026, 12, 8, 10),
                                "updated_at": datetime(2026, 12, 8, 11), "start_hour": 9, "weekday": "Tuesday",
                                "branch_id": 1, "classroom": "A", "class_name": "Yoga", "head_count": 5.0}])
    sessions = one.drop("session_id").crossJoin(spark.range(20_000).withColumnRenamed("id", "session_id"))
    tables = SessionTables(sessions, spark.createDataFrame([], CATALOG_SCHEMA),
                           spark.createDataFrame([], RULES_SCHEMA), spark.createDataFrame([], HOLIDAY_SCHEMA))
    before = held()
    assert ScoringRun(spark, "", tables=tables).clean.count() == 20_000
    assert held() - before < 20_000 * 20
