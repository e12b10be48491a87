"""Operators over the versioned session export.

The export holds every saved version of every session document, with exact repeats
from re-delivered files. A session's current state is its row with the highest
``version``; rows equal in ``(session_id, version)`` are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.sources.schemas import SESSION_COLUMNS

# About so many versions are put in order at once.
VERSIONS_IN_TASK = 500_000


def latest_versions(sessions: DataFrame, key: str | list[str] = "session_id",
                    order: str = "version") -> DataFrame:
    """One row per ``key`` (a column or several): the row with the highest ``order``.

    Planned as a ``row_number`` window with a group limit of one, so Spark keeps
    only each task's best row per key before the shuffle (a partial top-1) and the
    result does not depend on row order. Ties can only be exact repeats.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (sessions.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def current_sessions(sessions: DataFrame, wanted: Column | None = None,
                     columns: Sequence[str] = SESSION_COLUMNS,
                     versions_in_task: int = VERSIONS_IN_TASK) -> DataFrame:
    """The current state of each session, with all seventeen export columns or some of them.

    With ``wanted``, only of sessions whose current state meets that condition. Versions that
    don't meet it can only outvote others, so just their ids and numbers are shuffled. They are
    dealt out before they are put in order, in parts small enough to be sorted in memory.
    """
    if wanted is None:
        return latest_versions(sessions).select(*columns)
    state = F.when(wanted, F.struct(*columns)).alias("_state")
    parts = max(1, -(-sessions.count() // versions_in_task))
    dealt = sessions.select("session_id", "version", state).repartition(parts, "session_id")
    return latest_versions(dealt).where(F.col("_state").isNotNull()).select("_state.*")


def with_superseded_at(sessions: DataFrame, wanted: Column) -> DataFrame:
    """Every version that meets ``wanted`` once, with the time from which a higher one counts instead.

    Of other versions just the id, number and time are shuffled.
    """
    state = F.when(wanted, F.struct(*SESSION_COLUMNS)).alias("_state")
    newest_first = Window.partitionBy("session_id").orderBy(F.col("version").desc())
    return (sessions.select("session_id", "version", "updated_at", state)
            .select("_state", "version", F.lag("version").over(newest_first).alias("_before"),
                    F.min("updated_at").over(newest_first.rangeBetween(Window.unboundedPreceding, -1))
                    .alias("superseded_at"))
            .where("_state IS NOT NULL AND NOT version <=> _before").select("_state.*", "superseded_at"))


def duplicate_versions(sessions: DataFrame) -> DataFrame:
    """``(session_id, version)`` pairs delivered in more than one row, with the copy count."""
    return (sessions.groupBy("session_id", "version")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_versions(sessions: DataFrame, min_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Versions saved more than ``min_seconds`` after the session ended.

    ``lateness_days`` is whole days between ``end_time`` and ``updated_at``, rounded down.
    """
    return (sessions.where(F.col("end_time").isNotNull())
            .select("session_id", "version",
                    (F.col("updated_at") - F.col("end_time")).alias("_lateness"))
            .where(F.col("_lateness") > F.make_dt_interval(secs=F.lit(min_seconds)))
            .select("session_id", "version",
                    F.extract(F.lit("DAY"), "_lateness").cast("int").alias("lateness_days"))
            .dropDuplicates(["session_id", "version"]))
