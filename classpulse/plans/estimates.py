"""Jobs that apply the attendance model to sessions it was not fitted to.

Such a session's expected count is its month's effect times its cell's effect, even if
that month and cell never occur together among the modelled sessions.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.config import RunWindow
from classpulse.functions.calendar import wall_clock
from classpulse.operators import cleaning, outliers, versions
from classpulse.operators.model import CELL, REPLICATE, fit_poisson, model_strata
from classpulse.plans.scoring import MONTH, ScoringRun
from classpulse.session import stored
from classpulse.sources.readers import read_tables


def left_out_sessions(run: ScoringRun, sessions: DataFrame) -> DataFrame:
    """Of ``sessions``, those that would be modelled if the first filters let them through."""
    t = run.tables
    rows = cleaning.eligible_sessions(sessions, t.catalog, t.rules, t.holidays, run.window)
    return outliers.prune_rare_outliers(rows, run.voted_out).where(F.col("room_key").isNotNull())


def validate_attendance_model(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Per branch, the model's mean absolute error on unseen and on fitted sessions.

    Sessions fall into ``folds`` by id. One model per fold is fitted to the sessions of
    the other folds, all in the same jobs, and predicts those of its own. Sessions whose
    month or cell occurs in their own fold only are counted but not scored.
    """
    run = ScoringRun(spark, data_dir)
    counted = stored(run.modelled.groupBy(
        "branch_id", F.pmod("session_id", F.lit(folds)).cast("int").alias("fold"),
        *MONTH, *CELL, "head_count").agg(F.count("*").alias("k")), "counted-sessions")
    parts = counted.withColumn("head_count", F.col("head_count") * F.col("k"))
    training = (parts.groupBy("fold", *MONTH, *CELL)
                .agg(F.sum("k").alias("n"), F.sum("head_count").alias("y"))
                .withColumn(REPLICATE, F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
                .where(F.col("fold") != F.col(REPLICATE))
                .groupBy(REPLICATE, *MONTH, *CELL)
                .agg(F.sum("n").alias("sessions"), F.sum("y").alias("head_count_total")))
    s = run.settings
    unseen = fit_poisson(training, MONTH, CELL, start=run.full_fit, tolerance=s.tolerance,
                         max_passes=s.max_passes)
    rows = unseen.expected(counted.withColumnRenamed("fold", REPLICATE), unknown=None)
    rows = run.full_fit.expected(rows.withColumnRenamed("expected", "unseen").drop(REPLICATE))
    scored = F.when(F.col("unseen").isNotNull(), F.col("k"))

    def error(expected: str) -> F.Column:
        return F.try_divide(F.sum(scored * F.abs(F.col("head_count") - F.col(expected))),
                            F.sum(scored))

    return rows.groupBy("branch_id").agg(
        F.sum("k").alias("num_sessions"), F.coalesce(F.sum(scored), F.lit(0)).alias("scored_sessions"),
        error("unseen").alias("unseen_error"), error("expected").alias("fitted_error"))


def estimated_weekly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly attendance per branch, with estimates for sessions that were never counted."""
    run = ScoringRun(spark, data_dir)
    uncounted = left_out_sessions(run, versions.current_sessions(
        run.tables.sessions, cleaning.is_live() & F.col("head_count").isNull() & cleaning.in_window(run.window)))
    estimates = run.full_fit.expected(uncounted.select("branch_id", "week", *MONTH, *CELL),
                                      unknown=None)
    rows = run.modelled.select("branch_id", "week", "head_count").unionByName(
        estimates.select("branch_id", "week", F.lit(None).cast("double").alias("head_count"),
                         "expected"), allowMissingColumns=True)
    recorded = F.coalesce(F.sum("head_count"), F.lit(0.0))
    missing = F.col("head_count").isNull()
    return rows.groupBy("branch_id", "week").agg(
        F.count("head_count").alias("counted_sessions"),
        F.count_if(missing).alias("uncounted_sessions"),
        F.count_if(missing & F.col("expected").isNull()).alias("unestimated_sessions"),
        recorded.alias("recorded_attendance"),
        (recorded + F.coalesce(F.sum("expected"), F.lit(0.0))).alias("estimated_attendance"))


def substitute_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How substitutes draw against expectation, beside the instructors they cover for."""
    run = ScoringRun(spark, data_dir)
    held = versions.current_sessions(run.tables.sessions, cleaning.was_held()
                                     & F.col("sub_for").isNotNull() & cleaning.in_window(run.window))
    covered = left_out_sessions(run, cleaning.drop_missing_counts(held))
    keys = ["branch_id", "covered_instructor"]
    scored = run.full_fit.expected(covered.select(
        "branch_id", F.col("sub_for").alias("covered_instructor"), "head_count", *MONTH, *CELL),
        unknown=None).where(F.col("expected").isNotNull())
    substitutes = scored.groupBy(*keys).agg(
        F.count("*").alias("covered_sessions"),
        F.avg(F.col("head_count") - F.col("expected")).alias("substitute_residual"))
    own = (run.residuals.groupBy("branch_id", F.col("instructor").alias("covered_instructor"))
           .agg(F.avg("residual").alias("own_residual")))
    return substitutes.join(own, keys, "left").select(
        *keys, "covered_sessions", "substitute_residual", "own_residual",
        (F.col("substitute_residual") - F.col("own_residual")).alias("difference"))


def forecast_next_week(spark: SparkSession, data_dir: str,
                       window: RunWindow = RunWindow(date(2026, 12, 13))) -> DataFrame:
    """Expected attendance of every session scheduled for the week after the run date.

    Only session versions saved by the end of the run date are used, for the schedule as for
    the model. A session whose month or room slot is new gets no forecast.
    """
    next_day = datetime.combine(window.run_date + timedelta(days=1), time())
    tables = read_tables(spark, data_dir)
    known = tables.sessions.where(F.col("updated_at") < wall_clock(next_day))
    run = ScoringRun(spark, data_dir, window, tables=replace(tables, sessions=known))
    week = versions.current_sessions(known, cleaning.is_live() & (F.col("start_time") >= wall_clock(next_day))
                                     & (F.col("start_time") < wall_clock(next_day + timedelta(days=7))))
    planned = cleaning.scored_classes(cleaning.with_schedule_columns(week), tables.catalog, tables.rules)
    planned = outliers.prune_rare_outliers(planned, run.voted_out).where(F.col("room_key").isNotNull())
    return run.full_fit.expected(planned, unknown=None).select(
        "session_id", "start_time", "branch_id", "classroom", "class_name", "instructor",
        F.col("expected").alias("forecast"))
