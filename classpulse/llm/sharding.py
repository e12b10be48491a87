"""Shards of near-equal size made of consecutive keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampled keys per range: the sizes of ranges then rarely differ by more than half.
OVERSAMPLE = 20


def range_of(splitters: np.ndarray, key: Column, row: Column) -> Column:
    """The number of splitters at or before each (key, row) pair."""
    keys, rows = splitters[:, 0], splitters[:, 1]

    @F.pandas_udf("int")
    def find(key: pd.Series, row: pd.Series) -> pd.Series:
        found = np.searchsorted(keys, key.to_numpy(), side="left")
        last = np.searchsorted(keys, key.to_numpy(), side="right")
        # A key with splitters of its own holds much of the table: its rows are split by number.
        for at in np.flatnonzero(last > found):
            found[at] += np.searchsorted(rows[found[at]:last[at]], row.iat[at], side="right")
        return pd.Series(found)

    return find(key, row)


def sample_splitters(records: DataFrame, total: int, ranges: int, seed: int) -> np.ndarray:
    """Quantile boundaries of a key sample in which each record counts by its size."""
    uniform = F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(1 << 53)) / float(1 << 53)
    wanted = F.col("size") * (ranges * OVERSAMPLE / max(total, 1))
    drawn = sorted((r.key, r.row) for r in records.where(uniform < wanted).select("key", "row").collect())
    at = [len(drawn) * k // ranges for k in range(1, ranges)]
    return np.array(sorted({drawn[k] for k in at if k < len(drawn)}), np.int64).reshape(-1, 2)


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 8, max_rows: int = 500_000, seed: int = 11) -> DataFrame:
    """Cut ``docs``, in ascending id order, into ``shards`` of near-equal bytes.

    A record's size is its text's UTF-8 length (0 for null) plus ``overhead``. Keys sampled
    in proportion to size give the boundaries of many small ranges, each sorted by one task;
    a range with more than ``max_rows`` rows is split again by a sample of its own. A record
    belongs to the shard in which its first byte falls, so two shards differ by little more
    than one document. A null id comes first; repeated ids keep one order and may be split.
    The driver holds about 20 sampled keys per range, and one row per range.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, the place
    in the shard, gapless from 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumns({"row": F.monotonically_increasing_id(),
                   "key": F.coalesce("doc_id", F.lit(-(1 << 63)))}).checkpoint()
    whole = records.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    total = whole["size"] or 0
    ranges = max(4 * shards, -(-2 * whole["n"] // max_rows))
    splitters = sample_splitters(records, total, ranges, seed)
    while True:
        placed = records.withColumn("range", range_of(splitters, F.col("key"), F.col("row")))
        held = (placed.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
                .orderBy("range").toPandas())
        overfull = held[held["n"] > max_rows]
        if overfull.empty:
            break
        inside = placed.where(F.col("range").isin(overfull["range"].tolist()))
        seed += 1
        more = sample_splitters(inside, int(overfull["size"].sum()),
                                int(-(-4 * overfull["n"].sum() // max_rows)), seed)
        splitters = np.unique(np.concatenate([splitters, more]), axis=0)
    starts = docs.sparkSession.createDataFrame(
        list(zip(held["range"].tolist(), (held["n"].cumsum() - held["n"]).tolist(),
                 (held["size"].cumsum() - held["size"]).tolist())),
        "range int, rows_before long, bytes_before long")
    order = Window.partitionBy("range").orderBy("key", "row")
    before = F.col("bytes_before") + F.sum("size").over(order) - F.col("size")
    ranked = placed.join(starts, "range").select(
        "doc_id", "size", "text_crc32",
        F.floor(before * F.lit(shards) / F.lit(max(total, 1))).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(order) - 1).alias("place")).checkpoint()
    firsts = ranked.groupBy("shard").agg(F.min("place").alias("first"))
    return ranked.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
