"""Seeded bootstrap resamples of the modelled sessions.

Each replicate draws N sessions uniformly with replacement. Sessions lie in hash buckets;
a replicate's N draws are first dealt to the buckets by multinomial draws, then made
inside each bucket, next to its sessions. So no single draw is ever shuffled, the weights
of a replicate sum to exactly N, and the same seed gives the same rows under any
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.operators.model import REPLICATE

# Nodes of the tree of buckets that share one above them.
FAN_OUT = 4096
# Draws are shuffled in bytes; a row holds up to so many of each replicate.
MOST_IN_BYTE = 127


def _deal(level: int, seed: int, replicates: int):
    """Splits the draws of one node of the tree among the nodes below it, by their sessions."""
    def split(children: pa.Table) -> pa.Table:
        children = children.sort_by("node")
        held = children["held"].to_numpy().astype(float)
        above, draws = children["above"][0].as_py(), children["dealt"][0].as_py()
        place = [level, above + 1] if level else []
        dealt = np.stack([np.random.default_rng([seed, r, *place]).multinomial(draws[r], held / held.sum())
                          for r in range(replicates)], axis=1)
        ends = np.arange(len(held) + 1, dtype=np.int32) * replicates
        return pa.table({"node": children["node"], "dealt": pa.ListArray.from_arrays(ends, dealt.ravel())})
    return split


def deal_draws(held: DataFrame, totals: list[int], buckets: int, seed: int,
               fan_out: int = FAN_OUT) -> DataFrame:
    """``node`` (a bucket) and ``dealt``: its number of draws in every replicate.

    ``totals`` holds the draws of each replicate. They go down a tree whose leaves are the
    buckets (``node``, ``held`` sessions). Each node is split by itself, seeded by its place,
    so there may be any number of buckets.
    """
    spark = held.sparkSession
    depth = 1
    while fan_out ** depth < buckets:
        depth += 1
    dealt = spark.createDataFrame([(0, totals)], "above long, dealt array<long>")
    for level in range(depth):
        reach = fan_out ** (depth - 1 - level)
        nodes = (held.groupBy(F.expr(f"node div {reach}").alias("node")).agg(F.sum("held").alias("held"))
                 .withColumn("above", F.expr(f"node div {fan_out}")))
        dealt = (nodes.join(dealt, "above").groupBy("above")
                 .applyInArrow(_deal(level, seed, len(totals)), "node long, dealt array<long>")
                 .withColumnRenamed("node", "above"))
    return dealt.withColumnRenamed("above", "node")


def draw_sessions(sessions: DataFrame, replicates: int = 100, seed: int = 7919,
                  key: str = "session_id", rows_per_bucket: int = 20_000,
                  fan_out: int = FAN_OUT, totals: list[int] | None = None,
                  carry: Sequence[str] = ()) -> DataFrame:
    """``key`` and ``draws``: how often each session is drawn, an array over the replicates.

    A replicate makes as many draws as there are sessions, or as its entry in ``totals`` says.
    Columns to ``carry`` stay beside the draws, which are much larger, so no join has to bring them.
    """
    placed = sessions.select(key, *carry)
    total = placed.count()
    buckets = max(1, -(-total // rows_per_bucket))
    placed = placed.withColumn("node", F.pmod(F.xxhash64(key), F.lit(buckets)))
    held = placed.groupBy("node").agg(F.count("*").alias("held")).checkpoint()
    dealt = deal_draws(held, totals or [total] * replicates, buckets, seed, fan_out)

    def draw(bucket: pa.Table, share: pa.Table) -> pa.Table:
        number, draws = share["node"][0].as_py(), share["dealt"][0].as_py()
        bucket = bucket.select([key, *carry]).sort_by(key)
        ids = bucket[key]
        times = np.empty((len(ids), replicates), np.int16)
        for r in range(replicates):
            # Bucket 0 would otherwise repeat the stream that dealt the draws.
            rng = np.random.default_rng([seed, r, number + 1])
            times[:, r] = np.bincount(rng.integers(len(ids), size=draws[r]), minlength=len(ids))
        ends = np.arange(len(ids) + 1, dtype=np.int32) * replicates
        return bucket.append_column("draws", pa.ListArray.from_arrays(ends, times.ravel()))

    carried = "".join(f"{c} {sessions.schema[c].dataType.simpleString()}, " for c in carry)
    return placed.groupBy("node").cogroup(dealt.groupBy("node")).applyInArrow(
        draw, f"{key} long, {carried}draws array<smallint>")


def weighted_rows(drawn: DataFrame) -> DataFrame:
    """Rows with ``draws``, once per replicate that drew them, with their ``weight`` there."""
    return (drawn.select("*", F.posexplode("draws").alias(REPLICATE, "weight")).drop("draws")
            .where("weight > 0").withColumn("weight", F.col("weight").cast("int")))


def _same_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the draws of a batch's rows with equal stratum and head count.

    Sums too large for a byte go into several rows.
    """
    for batch in (b for b in batches if b.num_rows):
        stratum, head = batch["_stratum"].to_numpy(), batch["head_count"].to_numpy()
        order = np.lexsort([head, stratum])
        stratum, head = stratum[order], head[order]
        starts = np.flatnonzero(np.r_[True, (stratum[1:] != stratum[:-1]) | (head[1:] != head[:-1])])
        draws = batch["draws"].flatten().to_numpy().reshape(len(head), -1).astype(np.int32)
        summed = np.add.reduceat(draws[order], starts, dtype=np.int32)
        needed = np.maximum(1, -(-summed.max(axis=1) // MOST_IN_BYTE))
        whole = np.repeat(np.arange(len(starts)), needed)
        before = (np.arange(len(whole)) - np.repeat(np.cumsum(needed) - needed, needed)) * MOST_IN_BYTE
        parts = np.clip(summed[whole] - before[:, None], 0, MOST_IN_BYTE).astype(np.int8)
        ends = np.arange(len(whole) + 1, dtype=np.int32) * parts.shape[1]
        rows = batch.take(pa.array(order[starts][whole]))
        place = rows.schema.get_field_index("draws")
        yield rows.set_column(place, "draws", pa.ListArray.from_arrays(ends, parts.ravel()))


def _totals(keys: list[str]):
    """Each stratum's weighted totals per replicate, from rows sorted by stratum."""
    def rows(names: pa.RecordBatch, n: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
        at, replicate = np.nonzero(n)
        return pa.record_batch([pa.array(replicate.astype(np.int32)), *names.take(pa.array(at)).columns,
                                pa.array(n[at, replicate]), pa.array(y[at, replicate])],
                               names=[REPLICATE, *keys, "sessions", "head_count_total"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, None
        for batch in (b for b in batches if b.num_rows):
            stratum = batch["_stratum"].to_numpy()
            starts = np.flatnonzero(np.r_[True, stratum[1:] != stratum[:-1]])
            draws = batch["draws"].flatten().to_numpy().reshape(len(stratum), -1).astype(np.int64)
            n = np.add.reduceat(draws, starts)
            y = np.add.reduceat(draws * batch["head_count"].to_numpy()[:, None], starts)
            names = batch.select(keys).take(pa.array(starts))
            if kept and stratum[0] == last:
                n[0], y[0] = n[0] + kept[1][0], y[0] + kept[2][0]
            elif kept:
                yield rows(*kept)
            yield rows(names.slice(0, len(starts) - 1), n[:-1], y[:-1])
            last, kept = stratum[-1], (names.slice(len(starts) - 1), n[-1:], y[-1:])
        if kept:
            yield rows(*kept)
    return add_up


def replicate_strata(drawn: DataFrame, keys: list[str]) -> DataFrame:
    """Weighted session count and head-count total of every stratum in every replicate.

    ``drawn`` has the stratum's ``keys`` (strings), ``head_count`` and ``draws``. Draws stay
    arrays until they are added up, so there is never a row per session and replicate. Sessions
    with equal head counts are added up before the shuffle, which keeps crowded strata small.
    """
    names = ", ".join(f"{k} string" for k in keys)
    summed = (drawn.select(F.xxhash64(*keys).alias("_stratum"), *keys, "head_count", "draws")
              .mapInArrow(_same_counts, f"_stratum long, {names}, head_count double, draws array<tinyint>"))
    return (summed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _totals(keys), f"{REPLICATE} int, {names}, sessions long, head_count_total double"))


def bootstrap_weights(sessions: DataFrame, replicates: int = 100, seed: int = 7919,
                      key: str = "session_id", rows_per_bucket: int = 20_000) -> DataFrame:
    """``(replicate, session_id, weight)`` for every session drawn at least once."""
    drawn = draw_sessions(sessions, replicates, seed, key, rows_per_bucket)
    return weighted_rows(drawn).select(REPLICATE, key, "weight")


def replicate_coverage(strata: DataFrame, replicate_strata: DataFrame, replicates: int,
                       factors: list[str], cell: list[str]) -> DataFrame:
    """Per replicate, the model levels that drew no sessions.

    ``factor`` is the factor name (``cell`` for the room-slot cell) and ``level`` its
    value (a cell as ``room_key|hour_group|weekday_group``); a replicate that covers
    every level has no rows.
    """
    reps = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias(REPLICATE)
    level_cols = [(f, F.col(f)) for f in factors] + [("cell", F.concat_ws("|", *cell))]
    missing = None
    for name, expr in level_cols:
        every = strata.select(expr.alias("level")).distinct().select(reps, "level")
        drawn = (replicate_strata.where(F.col("sessions") > 0)
                 .select(REPLICATE, expr.alias("level")).distinct())
        part = (every.join(drawn, [REPLICATE, "level"], "left_anti")
                .select(REPLICATE, F.lit(name).alias("factor"), "level"))
        missing = part if missing is None else missing.unionByName(part)
    return missing
