"""Jobs over the raw export and current session states, one function per result.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.functions import buckets, calendar
from classpulse.operators import cleaning, validation, versions
from classpulse.plans.inputs import current, tables
from classpulse.session import fresh_path

# Cut-off of the example refresh: sessions changed on or after it are redone.
DEFAULT_CHANGE_CUTOFF = datetime(2026, 12, 1)


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with its declared schema; NaN head counts become null."""
    return tables(spark, data_dir).sessions


def current_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: its latest saved version."""
    return current(spark, data_dir)


def duplicate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.duplicate_versions(tables(spark, data_dir).sessions)


def late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.late_versions(tables(spark, data_dir).sessions)


def validate_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Field checks of every distinct saved version.

    One pass writes two Parquet tables: failing versions with their problems go to the
    quarantine, ``<root>/valid=false``, and passing ones to ``<root>/valid=true``. Returns the
    check of every version, read from there.
    """
    root = root or fresh_path(spark, "validated-sessions")
    checked = validation.checked_versions(tables(spark, data_dir).sessions)
    checked = checked.withColumn("valid", F.size("problems") == 0)
    checked.write.mode("overwrite").partitionBy("valid").parquet(root)
    stored = spark.read.schema(checked.schema).parquet(root)
    return stored.select("session_id", "version", "valid", "problems")


def changed_weeks_since(spark: SparkSession, data_dir: str,
                        cutoff: datetime = DEFAULT_CHANGE_CUTOFF) -> DataFrame:
    """Branch weeks with a session whose current version was saved on or after ``cutoff``."""
    cur = current(spark, data_dir).where(F.col("start_time").isNotNull())
    changed = cur.where(F.col("updated_at") >= calendar.wall_clock(cutoff))
    return (changed.groupBy("branch_id", calendar.week_key("start_time").alias("week"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir).where(F.col("start_time").isNotNull())
    return cur.select("session_id", calendar.month_key().alias("month"),
                      calendar.week_key().alias("week"), calendar.day_key().alias("day"))


def business_day_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    cur = versions.current_sessions(t.sessions).where(F.col("start_time").isNotNull())
    return cleaning.with_business_day(cur.select("session_id", "start_time"),
                                      t.holidays).select("session_id", "business_day")


def hour_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(
        "session_id", buckets.hour_group("start_hour").alias("hour_group"))


def weekday_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(
        "session_id", buckets.weekday_group("weekday").alias("weekday_group"))


def schedule_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(
        "session_id", buckets.schedule_slot("start_hour", "weekday").alias("slot"))


def week_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month of every week key that occurs among current sessions."""
    weeks = (current(spark, data_dir).where(F.col("start_time").isNotNull())
             .select(calendar.week_key().alias("week")).distinct())
    return weeks.select("week", calendar.week_month("week").alias("month"))


def room_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(
        "session_id", buckets.room_key("branch_id", "classroom").alias("room_key"))


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(
        "session_id", buckets.weekday_label("weekday").alias("weekday_label"))


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard spelling of every stored room, class, class type and instructor name.

    Names that differ only in case and white space belong together; the most used spelling
    is the standard.
    """
    fields = ["classroom", "class_name", "class_type", "instructor"]
    used = (current(spark, data_dir).select(*fields).unpivot([], fields, "field", "spelling")
            .where(F.col("spelling").isNotNull())
            .groupBy("field", "spelling").agg(F.count("*").alias("sessions")))
    plain = F.trim(F.regexp_replace(F.lower("spelling"), r"(?U)\s+", " "))
    most_used = Window.partitionBy("field", plain).orderBy(F.desc("sessions"), "spelling")
    return used.select("field", "spelling", F.first("spelling").over(most_used).alias("standard"), "sessions")
