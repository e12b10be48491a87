"""Packing token pieces into as few fixed-length sequences as a certified bound allows."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.tokens import text_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids binary"
# Bytes of token ids handed to Spark at once.
BATCH_BYTES = 4_000_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and cut what is longer than ``capacity``.

    All pieces but a document's first are ``capacity`` long. A null text counts as empty.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(ids, encoder.dtype.type(end_id)).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    start, end = end, end + capacity
                held += ids.nbytes
                if held >= BATCH_BYTES:
                    yield _pieces_batch(rows)
                    rows, held = [], 0
            yield _pieces_batch(rows)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col)
            .mapInArrow(cut, PIECE_SCHEMA))


def _pieces_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
        ["doc_id", "piece", "start", "length", "ids"])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item: each goes where it leaves least room."""
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms = 0  # bit r is set where some bin has r tokens free
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, used
            used += 1
        bins[item], offsets[item] = chosen, capacity - room
        open_bins[room - length].append(chosen)
        rooms |= 1 << room - length
    return bins, offsets


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat, from two families of dual-feasible functions.

    Such a function changes lengths so that whatever fitted in a bin still does; the sum of
    the changed lengths then bounds the bins. The first family drops items up to a limit and
    fills up those that leave no more than it; the second rounds to steps of 1/k.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    for limit in range(1, capacity // 2 + 1):
        held = int(count[limit:capacity - limit + 1] @ size[limit:capacity - limit + 1])
        best = max(best, int(count[capacity - limit + 1:].sum()) - (-held // capacity))
    for k in range(1, 21):
        scaled = (k + 1) * size
        even = scaled % capacity == 0
        changed = np.where(even, size * k, scaled // capacity * capacity)  # in units of 1/k
        best = max(best, -(-int(count @ changed) // (capacity * k)))
    return best


def pack_pieces(pieces: DataFrame, capacity: int, group_rows: int = 16_384) -> DataFrame:
    """Give every row of ``pieces`` a sequence and a place in it, by its ``length``.

    Rows are dealt into groups of about ``group_rows`` and packed by best-fit decreasing.
    A lower bound certifies a group that cannot do with fewer sequences. The others hand
    in all sequences that are not full; their rows are dealt anew into fewer groups and
    packed again, as long as that saves sequences. ``pieces`` must be a stored table.

    Returns the rows with ``sequence_id`` and ``offset``. A null length counts as 0, and a
    length over ``capacity`` is an error.
    """
    rows = pieces.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    waiting = rows.select("place", F.coalesce("length", F.lit(0)).cast("long").alias("length"))
    finished, earlier, left = [], None, waiting.count()
    for turn in itertools.count():
        groups = max(1, -(-left // group_rows))
        packed = _pack_groups(waiting, capacity, groups, turn).checkpoint()
        sequences = packed.select("sequence_id").distinct().count()
        if earlier is not None and sequences >= earlier[1]:
            finished.append(earlier[0])
            break
        settled = packed.where("certified OR full")
        waiting = packed.where("NOT (certified OR full)")
        finished.append(settled)
        left = waiting.count()
        earlier = waiting, waiting.select("sequence_id").distinct().count()
        if not left:
            break
    placed = finished[0]
    for more in finished[1:]:
        placed = placed.union(more)
    return rows.join(placed.select("place", "sequence_id", "offset"), "place").drop("place")


def _pack_groups(waiting: DataFrame, capacity: int, groups: int, turn: int) -> DataFrame:
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        held = np.bincount(bins, weights=lengths)
        return pd.DataFrame({
            "place": group["place"], "length": lengths,
            "sequence_id": (turn << 48) + (key[0] << 24) + bins, "offset": offsets,
            "certified": len(held) <= least_bins(lengths, capacity),
            "full": held[bins] == capacity})

    return (waiting.select("place", "length",
                           F.pmod(F.xxhash64(F.lit(turn), "place"), F.lit(groups)).alias("group"))
            .groupBy("group").applyInPandas(
                pack, "place long, length long, sequence_id long, offset long, "
                      "certified boolean, full boolean"))
