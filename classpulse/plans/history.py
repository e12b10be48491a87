"""Jobs over the whole session history: attendance roll-ups and instructor scores.

They read every current session with a recorded count (no run window, rules, catalog
or vote), so their cost grows with the full export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.buckets import schedule_slot
from classpulse.functions.calendar import week_key
from classpulse.functions.quantiles import approx_median, exact_median
from classpulse.operators import cleaning, report
from classpulse.operators.model import CELL, fit_poisson, model_strata
from classpulse.plans.inputs import current
from classpulse.session import stored


def counted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live current sessions with a head count and a start time, with week and slot."""
    live = cleaning.drop_missing_counts(cleaning.live_sessions(current(spark, data_dir)))
    return (live.where(F.col("start_time").isNotNull())
            .withColumn("week", week_key("start_time"))
            .withColumn("slot", schedule_slot("start_hour", "weekday")))


def median_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median head count per branch, week and class over the whole history."""
    rows = counted_sessions(spark, data_dir).where(
        F.col("branch_id").isNotNull() & F.col("class_name").isNotNull())
    return exact_median(rows, ["branch_id", "week", "class_name"], "head_count",
                        "median_attendance")


def weekly_attendance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions held and people counted per branch and week."""
    return (counted_sessions(spark, data_dir).where(F.col("branch_id").isNotNull())
            .groupBy("branch_id", "week")
            .agg(F.count(F.lit(1)).alias("num_sessions"),
                 F.sum("head_count").alias("total_attendance")))


def weekly_attendance_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median attendance, sessions and totals at the four grains in one aggregate."""
    rows = counted_sessions(spark, data_dir).select(*report.ALL_KEYS, "head_count")
    rolled = report.attendance_by_grain(rows, report.ROLLUP_GRAINS)
    return report.label_report(rolled, with_interval=False, with_branch_name=False)


def approx_weekly_median_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded-memory median head count per branch, week and class."""
    rows = counted_sessions(spark, data_dir).where(
        F.col("branch_id").isNotNull() & F.col("class_name").isNotNull())
    return rows.groupBy("branch_id", "week", "class_name").agg(
        approx_median("head_count").alias("approx_median"))


def approx_instructors_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct instructors per class from a sketch, well within 5% of the exact count."""
    rows = counted_sessions(spark, data_dir).where(F.col("class_name").isNotNull())
    return rows.groupBy("class_name").agg(
        F.when(F.count("instructor") == 0, F.lit(0)).otherwise(F.greatest(
            F.hll_sketch_estimate(F.hll_sketch_agg("instructor", F.lit(14))), F.lit(1)))
        .cast("bigint").alias("approx_instructors"))


def history_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete case of the history scored by one month-by-cell fit."""
    rows = cleaning.complete_cases(cleaning.with_schedule_columns(
        cleaning.drop_missing_counts(cleaning.live_sessions(current(spark, data_dir)))))
    rows = stored(rows.select("session_id", "branch_id", "week", "instructor", "head_count",
                              "month", *CELL), "history-sessions")
    strata = model_strata(rows, ["month"], CELL)
    expected = fit_poisson(strata, ["month"], CELL).expected(strata)
    return (rows.join(expected.select("month", *CELL, "expected"), ["month", *CELL], "left")
            .withColumn("residual", F.col("head_count") - F.col("expected")))


def instructor_weekly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median residual, sessions and attendance per branch, week and instructor."""
    rows = history_residuals(spark, data_dir).where(F.col("instructor").isNotNull())
    keys = ["branch_id", "week", "instructor"]
    counted = rows.groupBy(*keys, "residual", "head_count").agg(F.count(F.lit(1)).alias("_k"))
    return counted.groupBy(*keys).agg(
        F.percentile("residual", F.lit(0.5), F.col("_k")).alias("mar"),
        F.sum("_k").cast("bigint").alias("num_sessions"),
        F.sum(F.col("_k") * F.col("head_count")).cast("double").alias("total_attendance"))


def approx_pooled_median_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly median residual from a bounded-memory sketch; session counts are exact."""
    rows = history_residuals(spark, data_dir)
    return rows.groupBy("week").agg(F.count(F.lit(1)).alias("num_sessions"),
                                    approx_median("residual").alias("approx_mar"))
