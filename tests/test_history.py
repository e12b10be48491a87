"""Whole-history jobs: approximate results against exact ones on the samples."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from classpulse.config import RunWindow
from classpulse.plans import history, publishing
from classpulse.sources.report_store import read_report
from classpulse.sources.schemas import FULL_FIT_REPORT_SCHEMA
from tests.helpers import session_rows


def rank_bounds_hold(values, v):
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    n = len(values)
    return v in values and below <= 0.51 * n and above <= 0.51 * n


def test_approx_weekly_median_is_a_near_middle_value(spark, small_dir):
    rows = history.counted_sessions(spark, small_dir).where(
        F.col("branch_id").isNotNull() & F.col("class_name").isNotNull())
    groups = {}
    for r in rows.select("branch_id", "week", "class_name", "head_count").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    got = history.approx_weekly_median_attendance(spark, small_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        assert rank_bounds_hold(groups[(r[0], r[1], r[2])], r["approx_median"])


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_instructor_counts_within_five_percent(spark, data_root, size):
    folder = os.path.join(data_root, size)
    rows = history.counted_sessions(spark, folder).where(F.col("class_name").isNotNull())
    exact = {r[0]: r[1] for r in rows.groupBy("class_name")
             .agg(F.count_distinct("instructor")).collect()}
    got = {r[0]: r[1] for r in history.approx_instructors_per_class(spark, folder).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= round(0.05 * n)


def test_approx_pooled_median_residual(spark, small_dir):
    residuals = history.history_residuals(spark, small_dir)
    groups = {}
    for r in residuals.select("week", "residual").collect():
        groups.setdefault(r[0], []).append(r[1])
    got = history.approx_pooled_median_residual(spark, small_dir).collect()
    assert {r["week"] for r in got} == set(groups)
    for r in got:
        assert r["num_sessions"] == len(groups[r["week"]])
        assert rank_bounds_hold(groups[r["week"]], r["approx_mar"])


def test_incremental_refresh_replaces_only_changed_weeks(spark, small_dir, scratch):
    store = f"{scratch}/report"
    refreshed = publishing.incremental_week_refresh(spark, small_dir, store=None)
    assert refreshed.count() > 0
    from classpulse.plans.scoring import ScoringRun
    run = ScoringRun(spark, small_dir)
    publishing.replace_report(run.full_fit_report, store)
    before = {tuple(r) for r in read_report(spark, store, FULL_FIT_REPORT_SCHEMA).collect()}
    spoilt = run.full_fit_report.withColumn("mar", F.lit(-99.0))
    changed = publishing.changed_report_weeks(run.tables.sessions, run.window,
                                              publishing.DEFAULT_LAST_RUN)
    publishing.replace_weeks(spoilt, store, changed)
    weeks = publishing.refresh_changed_weeks(run, store, publishing.DEFAULT_LAST_RUN)
    after = {tuple(r) for r in read_report(spark, store, FULL_FIT_REPORT_SCHEMA).collect()}
    assert weeks and before == after


def test_moved_session_touches_both_weeks(spark):
    window = RunWindow.parse("20270110", 14)
    rows = session_rows(spark, [
        {"session_id": 5, "version": 1, "updated_at": datetime(2026, 11, 1)},
        {"session_id": 5, "version": 2, "updated_at": datetime(2026, 12, 5),
         "start_time": datetime(2026, 12, 15, 9), "end_time": datetime(2026, 12, 15, 10)}])
    assert publishing.changed_report_weeks(rows, window, datetime(2026, 12, 3)) == ["202649", "202651"]
