"""Jobs that publish reports into a stored, week-partitioned report table.

When no ``store`` path is given, each run writes a new table under the shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import DEFAULT_SETTINGS, DEFAULT_WINDOW, RunWindow, ScoringSettings
from classpulse.operators import cleaning, versions
from classpulse.functions.calendar import wall_clock, week_key
from classpulse.plans.scoring import ScoringRun
from classpulse.session import fresh_path, stored
from classpulse.sources.parts import PartedTable
from classpulse.sources.readers import read_tables
from classpulse.sources.report_store import (clear_replaced, read_report, replace_report,
                                             replace_weeks)
from classpulse.sources.schemas import FULL_FIT_REPORT_SCHEMA, REPORT_SCHEMA

# Cut-off of the example refresh: versions saved on or after it are new since the last run.
DEFAULT_LAST_RUN = datetime(2026, 12, 1)
# Weekly refreshes of the example report up to its run date.
DEFAULT_REFRESHES = tuple(datetime(2027, 1, 11) - timedelta(days=7 * k) for k in (3, 2, 1, 0))


def performance_report_full(spark: SparkSession, data_dir: str,
                            window: RunWindow = DEFAULT_WINDOW,
                            settings: ScoringSettings = DEFAULT_SETTINGS,
                            store: str | None = None) -> DataFrame:
    """Score the window and replace the whole stored report; returns the stored rows."""
    store = store or fresh_path(spark, "report")
    run = ScoringRun(spark, data_dir, window, settings)
    replace_report(run.performance_report, store)
    return read_report(spark, store, REPORT_SCHEMA)


def performance_report_week(spark: SparkSession, data_dir: str,
                            window: RunWindow = DEFAULT_WINDOW,
                            settings: ScoringSettings = DEFAULT_SETTINGS,
                            store: str | None = None) -> DataFrame:
    """Score the whole window, then replace only the run date's week in the store.

    Returns the stored rows of that week.
    """
    store = store or fresh_path(spark, "report")
    run = ScoringRun(spark, data_dir, window, settings)
    replace_weeks(run.performance_report, store, [window.week_key])
    return read_report(spark, store, REPORT_SCHEMA).where(F.col("week") == window.week_key)


def publish_full_fit_week(spark: SparkSession, data_dir: str,
                          window: RunWindow = DEFAULT_WINDOW,
                          settings: ScoringSettings = DEFAULT_SETTINGS,
                          store: str | None = None) -> DataFrame:
    """Replace the run date's week of a stored full-fit report; fails on an empty week."""
    store = store or fresh_path(spark, "full-fit-report")
    run = ScoringRun(spark, data_dir, window, settings)
    replace_weeks(run.full_fit_report, store, [window.week_key])
    return read_report(spark, store, FULL_FIT_REPORT_SCHEMA).where(
        F.col("week") == window.week_key)


def changed_report_weeks(sessions: DataFrame, window: RunWindow, since: datetime) -> list[str]:
    """Weeks of the window that hold, or held at ``since``, a session saved again after it."""
    columns = ["session_id", "start_time", "end_time"]
    earlier = sessions.where(F.col("updated_at") < wall_clock(since))
    changed = stored(versions.current_sessions(
        sessions, F.col("updated_at") >= wall_clock(since), columns), "changed-sessions")
    moved_from = versions.current_sessions(earlier, cleaning.in_window(window), columns).join(
        changed.select("session_id"), "session_id", "left_semi")
    touched = cleaning.trailing_window(changed.union(moved_from), window)
    return sorted(r["week"] for r in
                  touched.select(week_key("start_time").alias("week")).distinct().collect())


def refresh_changed_weeks(run: ScoringRun, store: str | PartedTable, since: datetime) -> list[str]:
    """Rescore and replace only the stored weeks touched since ``since``."""
    weeks = changed_report_weeks(run.tables.sessions, run.window, since)
    if weeks:
        replace_weeks(run.full_fit_report, store, weeks, allow_empty=True)
    return weeks


def run_as_of(spark: SparkSession, data_dir: str, window: RunWindow, settings: ScoringSettings,
              moment: datetime) -> ScoringRun:
    """A run over the export as it stood at ``moment``: only versions saved before it."""
    inputs = read_tables(spark, data_dir)
    before = inputs.sessions.where(F.col("updated_at") < wall_clock(moment))
    return ScoringRun(spark, data_dir, window, settings,
                      tables=dataclasses.replace(inputs, sessions=before))


def incremental_week_refresh(spark: SparkSession, data_dir: str,
                             window: RunWindow = DEFAULT_WINDOW,
                             settings: ScoringSettings = DEFAULT_SETTINGS,
                             since: datetime = DEFAULT_LAST_RUN,
                             store: str | None = None) -> DataFrame:
    """Refresh the weeks of a stored full-fit report that changed after the last run.

    Without a ``store`` the job first publishes the report as the export stood at
    ``since`` (only versions saved before it), then refreshes the weeks that later
    versions touched. Returns the stored report afterwards.
    """
    if store is None:
        store = fresh_path(spark, "full-fit-report")
        replace_report(run_as_of(spark, data_dir, window, settings, since).full_fit_report, store)
    refresh_changed_weeks(ScoringRun(spark, data_dir, window, settings), store, since)
    return read_report(spark, store, FULL_FIT_REPORT_SCHEMA)


def clean_report_store(spark: SparkSession, data_dir: str, window: RunWindow = DEFAULT_WINDOW,
                       settings: ScoringSettings = DEFAULT_SETTINGS,
                       cut_offs: Sequence[datetime] = DEFAULT_REFRESHES,
                       store: str | None = None,
                       readers_take: timedelta = timedelta(hours=12)) -> DataFrame:
    """Keep a stored full-fit report up to date, then delete what no reader can still need.

    The report is published as the export stood at the first of ``cut_offs``. At each later
    one, the weeks changed since the one before are replaced. Parts that were replaced at
    least ``readers_take`` ago go; without a ``store`` the run writes a folder that nobody else
    reads, and they go at once. Parts that other runs wrote always stay.

    Returns one row per part: ``part``, ``weeks`` (how many it holds) and ``state``, which is
    ``current``, ``replaced`` or ``deleted``.
    """
    if store is None:
        store, readers_take = fresh_path(spark, "full-fit-report"), timedelta(0)
    parts = PartedTable(spark, store)
    replace_report(run_as_of(spark, data_dir, window, settings, cut_offs[0]).full_fit_report, parts)
    for last, now in pairwise(cut_offs):
        refresh_changed_weeks(run_as_of(spark, data_dir, window, settings, now), parts, last)
    weeks = {name: len(parts.partitions(name)) for name in parts.complete()}
    states = clear_replaced(parts, readers_take)
    return spark.createDataFrame([(name, weeks[name], state) for name, state in states.items()],
                                 "part string, weeks int, state string")
