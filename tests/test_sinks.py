from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from classpulse.plans import publishing, sessions
from classpulse.sources.parts import PartedTable
from classpulse.sources.report_store import (EmptyReportError, clear_replaced, read_report,
                                             replace_report, replace_weeks)
from classpulse.sources.schemas import REPORT_SCHEMA


def report_rows(spark, week_values):
    rows = [("class", 1, "1", "202701", w, None, "Flow", None, None, 5.0, v, v - 1, v + 1, 2.0,
             3, 15.0) for w, v in week_values]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def stored(spark, path):
    return sorted((r["week"], r["mar"]) for r in read_report(spark, path, REPORT_SCHEMA).collect())


def test_week_rewrite_keeps_other_weeks(spark, scratch):
    path = f"{scratch}/report"
    replace_report(report_rows(spark, [("202652", 1.0), ("202701", 2.0)]), path)
    new = report_rows(spark, [("202652", 9.0), ("202701", 3.0)])
    replace_weeks(new, path, ["202701"])
    replace_weeks(new, path, ["202701"])
    assert stored(spark, path) == [("202652", 1.0), ("202701", 3.0)]
    assert read_report(spark, path, REPORT_SCHEMA).schema["week"].dataType.simpleString() == "string"


def test_empty_results_leave_the_store_alone(spark, scratch):
    path = f"{scratch}/report"
    replace_report(report_rows(spark, [("202652", 1.0)]), path)
    with pytest.raises(EmptyReportError):
        replace_weeks(report_rows(spark, [("202652", 4.0)]), path, ["202701"])
    with pytest.raises(EmptyReportError):
        replace_report(report_rows(spark, [("202652", 1.0)]).where(F.lit(False)), path)
    assert stored(spark, path) == [("202652", 1.0)]


def test_week_that_became_empty_is_cleared(spark, scratch):
    path = f"{scratch}/report"
    replace_report(report_rows(spark, [("202651", 1.0), ("202652", 2.0), ("202701", 3.0)]), path)
    replace_weeks(report_rows(spark, [("202701", 4.0)]), path, ["202652", "202701"])
    assert stored(spark, path) == [("202651", 1.0), ("202701", 4.0)]
    replace_weeks(report_rows(spark, []), path, ["202701"], allow_empty=True)
    assert stored(spark, path) == [("202651", 1.0)]


def stopped_write(rows, folder, partition_by):
    """A part whose write was stopped before Spark marked it complete."""
    (rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy(partition_by).parquet(folder))


def test_stopped_report_write_changes_nothing(spark, scratch):
    path = f"{scratch}/report"
    replace_report(report_rows(spark, [("202652", 1.0), ("202701", 2.0)]), path)
    stopped_write(report_rows(spark, [("202652", 8.0)]), f"{path}/part=00000001-whole", "week")
    assert stored(spark, path) == [("202652", 1.0), ("202701", 2.0)]
    replace_weeks(report_rows(spark, [("202701", 3.0)]), path, ["202701"])
    assert stored(spark, path) == [("202652", 1.0), ("202701", 3.0)]


def test_validation_writes_passing_and_failing_versions_once(spark, small_dir, scratch):
    checks = sessions.validate_sessions(spark, small_dir, scratch)
    failing = spark.read.parquet(f"{scratch}/valid=false")
    passing = spark.read.parquet(f"{scratch}/valid=true")
    assert failing.where("size(problems) = 0").count() == passing.where("size(problems) > 0").count() == 0
    assert failing.count() == checks.where("not valid").count() > 0
    assert failing.count() + passing.count() == checks.count()


def test_clearing_a_report_spares_readers_and_other_runs(spark, scratch):
    path = f"{scratch}/report"
    rows = report_rows(spark, [("202652", 1.0), ("202701", 2.0)])
    replace_report(rows, path)
    parts = PartedTable(spark, path)
    replace_weeks(rows, parts, ["202701"])
    replace_report(rows.withColumn("mar", F.lit(3.0)), parts)
    for value, week in ((4.0, "202652"), (5.0, "202701"), (6.0, "202652")):
        replace_weeks(rows.withColumn("mar", F.lit(value)), parts, [week])
    reader = read_report(spark, path, REPORT_SCHEMA)
    early = clear_replaced(parts, timedelta(hours=1))
    assert list(early.values()) == ["replaced", "replaced", "current", "replaced", "current", "current"]
    assert sorted(r["mar"] for r in reader.collect()) == [5.0, 6.0]
    late = clear_replaced(parts, timedelta(0))
    assert list(late.values()) == ["replaced", "deleted", "current", "deleted", "current", "current"]
    assert parts.complete() == [n for n, state in late.items() if state != "deleted"]
    assert stored(spark, path) == [("202652", 6.0), ("202701", 5.0)]
    assert clear_replaced(PartedTable(spark, f"{scratch}/none"), timedelta(0)) == {}


def test_weekly_refreshes_leave_only_current_parts(spark, small_dir, scratch):
    path = f"{scratch}/report"
    found = publishing.clean_report_store(spark, small_dir, store=path, readers_take=timedelta(0)).collect()
    assert len(found) > 1 and {r["state"] for r in found} <= {"current", "deleted"}
    assert PartedTable(spark, path).complete() == [r["part"] for r in found if r["state"] == "current"]
    assert read_report(spark, path, publishing.FULL_FIT_REPORT_SCHEMA).count() > 0
