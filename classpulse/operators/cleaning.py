"""Cleaning steps that turn current session states into sessions fit to score.

The order follows the scoring job: trailing window, live sessions, derived calendar
and slot columns, closed-day zeros, catalog exclusions, missing counts, keyword
rules. Each step is a plain DataFrame transformation, so Catalyst fuses the filters
and prunes the columns that later steps never read.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.config import RunWindow
from classpulse.functions.buckets import hour_group, room_key, schedule_slot, weekday_group
from classpulse.functions.calendar import is_workday, month_key, wall_clock, week_key
from classpulse.operators.keywords import valid_rules, with_matches

log = logging.getLogger(__name__)

# Rule categories and the session column each one searches.
RULE_TARGETS = [
    ("classname", "class_name"),
    ("instructor", "instructor"),
    ("classroom", "classroom"),
    ("classtype", "class_type"),
    ("description", "description"),
]
# Up to this many rules are tried on every row where it is read; more are found by an index.
RULES_IN_ROW = 64

CLEAN_COLUMNS = ["session_id", "start_time", "branch_id", "classroom", "class_name",
                 "class_type", "instructor", "head_count", "month", "week",
                 "business_day", "hour_group", "weekday_group", "slot", "room_key"]


def in_window(window: RunWindow) -> Column:
    """Strictly inside ``(window.start, window.end)``; a null bound fails."""
    return ((F.col("start_time") > wall_clock(window.start))
            & (F.col("end_time") < wall_clock(window.end)))


def trailing_window(sessions: DataFrame, window: RunWindow) -> DataFrame:
    """Sessions strictly inside ``(window.start, window.end)``; a null bound fails."""
    return sessions.where(in_window(window))


def was_held() -> Column:
    """Neither cancelled nor deleted; null flags pass."""
    return ~F.col("canceled").eqNullSafe(True) & ~F.col("deleted").eqNullSafe(True)


def is_live() -> Column:
    """Held, and not taught by a substitute."""
    return was_held() & F.col("sub_for").isNull()


def is_counted() -> Column:
    """Live, with a recorded head count."""
    return is_live() & F.col("head_count").isNotNull()


def live_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(is_live())


def drop_missing_counts(sessions: DataFrame) -> DataFrame:
    """Sessions with a recorded head count; NaN was turned into null on load."""
    return sessions.where(F.col("head_count").isNotNull())


def with_business_day(sessions: DataFrame, holidays: DataFrame,
                      ts: str = "start_time", name: str = "business_day") -> DataFrame:
    """Add ``business_day``: Monday to Friday and not a date of the holiday calendar.

    The calendar holds a few dates per year; the join is left to the planner, which
    broadcasts it from its measured size.
    """
    dates = holidays.select(F.col("holiday_date").alias("_holiday")).distinct()
    joined = sessions.join(dates, F.to_date(F.col(ts)) == F.col("_holiday"), "left")
    return (joined.withColumn(name, is_workday(ts) & F.col("_holiday").isNull())
            .drop("_holiday"))


def closed_day_zeros(sessions: DataFrame) -> Column:
    """Condition of a zero head count on a day the clubs are closed."""
    return (F.col("head_count") == 0) & ~F.col("business_day")


def excluded_classes(catalog: DataFrame) -> DataFrame:
    """Class names with at least one catalog row whose flag is false, exactly as stored."""
    return (catalog.where(F.col("cal_performance") == F.lit(False))
            .select("class_name").distinct())


def exclude_classes(sessions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Sessions whose class name exactly equals an excluded name."""
    return sessions.join(excluded.select("class_name"), "class_name", "left_semi")


def active_cleaning_rules(rules: DataFrame, warn: bool = True) -> DataFrame:
    """Rules with a known category and a key, with the session column they search.

    With ``warn`` the rules that are ignored are logged with their category.
    """
    target = None
    for category, column in RULE_TARGETS:
        cond = F.col("category") == category
        target = (F.when(cond, F.lit(column)) if target is None
                  else target.when(cond, F.lit(column)))
    tagged = rules.withColumn("target_column", target)
    if warn:
        for row in (tagged.where(F.col("target_column").isNull() | F.col("key").isNull())
                    .select("rule_id", "category", "key").collect()):
            log.warning("cleaning rule %s ignored: category %r, key %r",
                        row["rule_id"], row["category"], row["key"])
    return (tagged.where(F.col("target_column").isNotNull() & F.col("key").isNotNull())
            .select("rule_id", "category", "key", "target_column"))


def _rule_list(active_rules: DataFrame) -> list[tuple[int, str, str]]:
    rows = active_rules.select("rule_id", "key", "target_column").collect()
    return valid_rules(active_rules.sparkSession, [tuple(r) for r in rows])


def _rule_matches(rule_list: list[tuple[int, str, str]]) -> Column:
    """Array of the ids of the rules whose key is found in the lower-cased target.

    Each key is a Java regular expression compiled once per task; a null target
    matches nothing, and keys are not lower-cased.
    """
    hits = [F.when(F.coalesce(F.lower(F.col(column)).rlike(key), F.lit(False)),
                   F.lit(rule_id).cast("bigint"))
            for rule_id, key, column in rule_list]
    if not hits:
        return F.array().cast("array<bigint>")
    return F.array_compact(F.array(*hits))


def keyword_matches(sessions: DataFrame, active_rules: DataFrame) -> DataFrame:
    """One row per (session, matching rule); keys that are no regular expression match nothing."""
    rules = _rule_list(active_rules)
    if len(rules) > RULES_IN_ROW:
        return with_matches(sessions, rules, "inner").select("session_id", "rule_id")
    matched = sessions.select("session_id", _rule_matches(rules).alias("_rules"))
    return matched.select("session_id", F.explode("_rules").alias("rule_id"))


def drop_keyword_matches(sessions: DataFrame, active_rules: DataFrame) -> DataFrame:
    """Sessions that no active rule matches."""
    rules = _rule_list(active_rules)
    if len(rules) > RULES_IN_ROW:
        return with_matches(sessions, rules, "left_anti")
    return sessions.where(F.size(_rule_matches(rules)) == 0)


def with_schedule_columns(sessions: DataFrame) -> DataFrame:
    """Add the calendar and slot columns the outlier vote, model and reports use."""
    return sessions.select(
        "*",
        month_key("start_time").alias("month"),
        week_key("start_time").alias("week"),
        hour_group("start_hour").alias("hour_group"),
        weekday_group("weekday").alias("weekday_group"),
        schedule_slot("start_hour", "weekday").alias("slot"),
        room_key("branch_id", "classroom").alias("room_key"),
    )


def scored_classes(sessions: DataFrame, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Sessions that no catalog entry or keyword rule excludes."""
    kept = sessions.join(excluded_classes(catalog), "class_name", "left_anti")
    return drop_keyword_matches(kept, active_cleaning_rules(rules))


def eligible_sessions(sessions: DataFrame, catalog: DataFrame, rules: DataFrame,
                      holidays: DataFrame, window: RunWindow) -> DataFrame:
    """Sessions of the window that no closed day, catalog entry or rule excludes.

    Adds the calendar and slot columns.
    """
    rows = with_schedule_columns(trailing_window(sessions, window))
    rows = with_business_day(rows, holidays)
    rows = rows.where(~F.coalesce(closed_day_zeros(rows), F.lit(False)))
    return scored_classes(rows, catalog, rules)


def clean_sessions(current: DataFrame, catalog: DataFrame, rules: DataFrame,
                   holidays: DataFrame, window: RunWindow) -> DataFrame:
    """Current sessions of the window that are fit to model, one row per session."""
    counted = drop_missing_counts(live_sessions(current))
    return eligible_sessions(counted, catalog, rules, holidays, window).select(*CLEAN_COLUMNS)


def complete_cases(sessions: DataFrame) -> DataFrame:
    """Sessions with every model factor: a start time (for the month) and a room key.

    Hour and weekday groups are never null, so they exclude nothing.
    """
    return sessions.where(F.col("start_time").isNotNull() & F.col("room_key").isNotNull())
