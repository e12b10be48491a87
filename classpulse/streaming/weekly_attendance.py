"""Weekly sessions and attendance per branch, maintained from the streamed export.

A session counts through its latest version only. For every micro-batch the job
compares each session's newest version in the batch with its stored state and
writes signed contributions to a ``BatchLog``: minus the old version's (branch, week,
count) when it was counted, plus the new one's when it counts (live, with a head
count and a start time). The weekly totals are the sum of these contributions, so a
newer version moves a session between weeks, and a version that is cancelled,
deleted, substituted or loses its count withdraws it.

The state table stores, with each session's current contribution, the one it
replaced and the batch that replaced it. A batch replayed after a failure finds its
own earlier writes, takes the replaced contribution as its base, and so writes the
same contributions again: nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.functions.calendar import week_key
from classpulse.operators.cleaning import is_live
from classpulse.operators.versions import latest_versions
from classpulse.sources.tables import BatchLog, LatestStateTable
from classpulse.streaming.session_state import session_stream

CONTRIBUTION = [("counted", T.BooleanType()), ("branch_id", T.LongType()),
                ("week", T.StringType()), ("head_count", T.DoubleType())]

STATE_SCHEMA = T.StructType(
    [T.StructField("session_id", T.LongType()), T.StructField("version", T.IntegerType())]
    + [T.StructField(n, t) for n, t in CONTRIBUTION]
    + [T.StructField("prev_version", T.IntegerType())]
    + [T.StructField(f"prev_{n}", t) for n, t in CONTRIBUTION]
    + [T.StructField("batch_id", T.LongType())])

DELTA_SCHEMA = T.StructType([
    T.StructField("branch_id", T.LongType()), T.StructField("week", T.StringType()),
    T.StructField("d_sessions", T.LongType()), T.StructField("d_attendance", T.DoubleType())])


def contributions(rows: DataFrame) -> DataFrame:
    """Latest version per session in ``rows`` with what it adds to the weekly totals."""
    latest = latest_versions(rows)
    counted = (is_live() & F.col("head_count").isNotNull()
               & F.col("start_time").isNotNull() & F.col("branch_id").isNotNull())
    return latest.select("session_id", "version", counted.alias("counted"), "branch_id",
                          week_key("start_time").alias("week"), "head_count")


def apply_batch(batch: DataFrame, batch_id: int, state: LatestStateTable, log: BatchLog) -> None:
    """Write the batch's signed contributions, then record the new session states."""
    new = contributions(batch).checkpoint(eager=True)
    stored = state.lookup(new.select("session_id"))
    replay = F.col("s.batch_id") == F.lit(batch_id)
    base = {n: F.when(replay, F.col(f"s.prev_{n}")).otherwise(F.col(f"s.{n}"))
            for n, _ in CONTRIBUTION}
    base_version = F.when(replay, F.col("s.prev_version")).otherwise(F.col("s.version"))
    joined = new.alias("n").join(stored.alias("s"), "session_id", "left").select(
        "session_id", F.col("n.version").alias("version"),
        *[F.col(f"n.{n}").alias(n) for n, _ in CONTRIBUTION],
        base_version.alias("prev_version"),
        *[base[n].alias(f"prev_{n}") for n, _ in CONTRIBUTION])
    changed = joined.where(F.col("prev_version").isNull()
                           | (F.col("version") > F.col("prev_version"))).checkpoint(eager=True)
    minus = changed.where(F.coalesce(F.col("prev_counted"), F.lit(False))).select(
        F.col("prev_branch_id").alias("branch_id"), F.col("prev_week").alias("week"),
        F.lit(-1).cast("bigint").alias("d_sessions"),
        (-F.col("prev_head_count")).alias("d_attendance"))
    plus = changed.where(F.col("counted")).select(
        "branch_id", "week", F.lit(1).cast("bigint").alias("d_sessions"),
        F.col("head_count").alias("d_attendance"))
    deltas = (minus.unionByName(plus).groupBy("branch_id", "week")
              .agg(F.sum("d_sessions").alias("d_sessions"),
                   F.sum("d_attendance").alias("d_attendance")))
    log.write(deltas, batch_id)
    state.upsert(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def weekly_totals(log: BatchLog) -> DataFrame:
    """Current totals per (branch, week): the sum of all contributions written so far."""
    return (log.read().groupBy("branch_id", "week")
            .agg(F.sum("d_sessions").alias("num_sessions"),
                 F.sum("d_attendance").alias("total_attendance"))
            .where(F.col("num_sessions") > 0))


def run_weekly_attendance(spark: SparkSession, source: str, root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Consume everything available at ``source``; tables and checkpoint live under ``root``."""
    state = LatestStateTable(spark, f"{root}/state", STATE_SCHEMA)
    log = BatchLog(spark, f"{root}/contributions", DELTA_SCHEMA)
    query = (session_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, state, log))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return weekly_totals(log)
