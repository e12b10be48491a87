"""Removes passages that already occurred in an earlier document.

Finding repeated strings takes the suffixes of all texts in order. Sorting every suffix would
move each text many times over, so, as in induced sorting, only a sample of them is sorted and the
others follow from it. The sample holds a suffix start ("anchor") for every string of the wanted
length, chosen by the string's own bytes, so equal strings have their anchor at the same place.

1. Anchors whose first bytes occur in one document only are passed over. Which ones repeat is
   found by counting hashes and kept in a bit table of fixed size; it can let others through
   but holds no repeated one back.
2. Spark sorts the suffixes at the other anchors, on disk where memory does not do. Each brings
   along the bytes before it.
3. From the common prefixes of neighbours in that order follow the groups of equal strings that
   start at an anchor; taking in one more byte on the left and one less on the right gives
   those that start a byte earlier, and so on (:func:`earlier_starts`).

Exact copies of a whole document are settled before.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.phrases import joined
from classpulse.session import fresh_path

LENGTH = 50
# Bytes that choose an anchor, and how many starts they are chosen from.
CONTEXT = 24
CHOICE = LENGTH - CONTEXT + 1
# Bytes of text looked at together; positions must fit 24 bits.
BATCH_BYTES = 4_000_000
# Bits of the table of repeated contexts: 32 MB that go to every task.
TABLE_BITS = 1 << 28
# Anchors whose hashes one task counts.
ANCHORS_IN_TASK = 4_000_000

OPEN_TUPLES = 200_000


def find_anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of texts that lie one after the other, ending at ``ends``.

    Returns their positions, the hash of the bytes there, and the first and last start of the
    strings that each one stands for. Every string of ``LENGTH`` bytes within a text has one.
    """
    padded = np.concatenate([text, np.zeros(CONTEXT, np.uint8)])
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(np.uint64)[:, 0]
    hashes = joined(joined(eight[:len(text)], eight[8:len(text) + 8]), eight[16:len(text) + 16])
    # The smallest hash is chosen, the first of equal ones.
    least = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(len(text), dtype=np.uint64)
    size = 1
    while 2 * size <= CHOICE:
        least = np.minimum(least[:len(least) - size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - (CHOICE - size)], least[CHOICE - size:])
    inside = np.ones(len(text) + 1, bool)
    begins = np.append(0, ends[:-1])
    for back in range(1, LENGTH):  # too close to the end of their text
        at = ends - back
        inside[at[at >= begins]] = False
    starts = np.flatnonzero(inside[:len(text)])
    chosen = (least[starts] & np.uint64(0xFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    anchors = chosen[new]
    return anchors, hashes[anchors], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Keys, joined texts and their ends; a text is never cut, so a long one may stand alone."""
    keys, texts, size = [], [], 0

    def together():
        ends = np.cumsum([len(t) for t in texts])
        return keys, np.frombuffer(b"".join(texts), np.uint8), ends

    for batch in batches:
        for *key, text in zip(*(batch[c].to_pylist() for c in ("id", "mark", "text"))):
            if len(text) < LENGTH:
                continue
            if texts and size + len(text) > BATCH_BYTES:
                yield together()
                keys, texts, size = [], [], 0
            keys.append(key)
            texts.append(text)
            size += len(text)
    if texts:
        yield together()


def _shares(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The task that counts a hash, and what it counts."""
    return (hashes % np.uint64(parts)).astype(np.int32), (hashes >> np.uint64(32)).astype(np.uint32)


def _contexts(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text, ends in _batches(batches):
            anchors, hashes, _, _ = find_anchors(text, ends)
            owner = np.searchsorted(ends, anchors, side="right").astype(np.uint64)
            once = np.unique(joined(owner, hashes), return_index=True)[1]  # once a document
            part, held = _shares(hashes[once], parts)
            order = np.argsort(part, kind="stable")
            begins = np.flatnonzero(np.diff(part[order], prepend=-1))
            yield pa.record_batch({
                "part": pa.array(part[order[begins]]),
                "hashes": pa.array([h.tobytes() for h in np.split(held[order], begins[1:])]
                                   if len(order) else [], pa.binary())})
    return send


def _repeated(part: pa.Table) -> pa.Table:
    """Places in the bit table of hashes that several documents have."""
    held = np.sort(np.frombuffer(b"".join(part["hashes"].to_pylist()), np.uint32))
    again = np.unique(held[1:][held[1:] == held[:-1]])
    return pa.table({"slot": (again % TABLE_BITS).astype(np.int64)})


def _tuples(table):
    """The suffixes at anchors whose context repeats, with the bytes before them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table.value, np.uint8)
        for keys, text, ends in _batches(batches):
            anchors, hashes, first, last = find_anchors(text, ends)
            slot = (hashes >> np.uint64(32)) % np.uint64(TABLE_BITS)
            known = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1) > 0
            anchors, hashes, first, last = (x[known] for x in (anchors, hashes, first, last))
            owner = np.searchsorted(ends, anchors, side="right")
            begins = np.append(0, ends[:-1])[owner]
            data = text.tobytes()
            ids, marks = (np.array([k[i] for k in keys], np.int64) for i in (0, 1))
            # Both sides end where no string of the anchor reaches.
            after = [data[a:b + LENGTH] for a, b in zip(anchors.tolist(), last.tolist())]
            before = [data[a:b][::-1] for a, b in zip(first.tolist(), anchors.tolist())]
            yield pa.record_batch({
                "context": pa.array(hashes.view(np.int64)), "after": pa.array(after, pa.binary()),
                "before": pa.array(before, pa.binary()), "nearest": pa.array((anchors - last).astype(np.int32)),
                "id": pa.array(ids[owner]), "mark": pa.array(marks[owner]),
                "at": pa.array(anchors - begins)})
    return cut


def _padded(values: pa.Array, width: int) -> np.ndarray:
    lengths = np.diff(np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1])
    out = np.zeros((len(values), width), np.uint8)
    flat = np.frombuffer(b"".join(values.to_pylist()), np.uint8)
    row = np.repeat(np.arange(len(values)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def earlier_starts(after: np.ndarray, before: np.ndarray, nearest: np.ndarray, farthest: np.ndarray,
                   ids: np.ndarray) -> np.ndarray:
    """For suffixes in order, which of their strings also start in a document with a smaller id.

    Bit k of the result stands for the string that starts k bytes before the anchor. ``after``
    holds the bytes from the anchor on and ``before`` those on its left, nearest first.
    """
    differ = after[1:] != after[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), after.shape[1]) if len(after) else differ
    found = np.zeros(len(after), np.int64)
    left = np.zeros(len(after), np.int64)
    for back in range(CHOICE):
        if back:  # one more byte on the left puts equal strings in finer groups
            left = np.unique(left * 256 + before[:, back - 1], return_inverse=True)[1]
        here = np.flatnonzero((nearest <= back) & (back <= farthest))
        if not len(here):
            continue
        right = np.cumsum(np.append(0, common < LENGTH - back))[here]
        order = np.lexsort((ids[here], left[here], right))
        group, owner = np.stack([right, left[here]])[:, order], ids[here][order]
        new = np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0))
        smallest = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
        found[here[order[owner > smallest]]] |= 1 << back
    return found


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole contexts at a time, from tuples in the order of their suffixes."""
    def repeated(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        before = table["before"].chunk(0)
        lengths = np.array([len(b) for b in before.to_pylist()])
        found = earlier_starts(_padded(table["after"].chunk(0), LENGTH), _padded(before, CHOICE),
                               table["nearest"].to_numpy(), lengths, table["id"].to_numpy())
        kept = found > 0
        return pa.record_batch({c: table[c].to_numpy()[kept] for c in ("id", "mark", "at")}
                               | {"starts": found[kept]})

    held: list[pa.Table] = []
    for batch in (b for b in batches if b.num_rows):
        contexts = batch["context"].to_numpy()
        cut = int(np.searchsorted(contexts, contexts[-1]))
        if sum(map(len, held)) >= OPEN_TUPLES and (cut or held[-1]["context"][-1].as_py() != contexts[0]):
            yield repeated(pa.concat_tables([*held, pa.table(batch[:cut])]))
            held = [pa.table(batch[cut:])]
        else:
            held.append(pa.table(batch))
    if held:
        yield repeated(pa.concat_tables(held))


def kept_bytes(text: bytes, marks: list | None, whole: bool) -> tuple[int, int, str]:
    """Removed bytes, removed runs and the SHA-256 of what is left."""
    if whole:
        return len(text), 1, hashlib.sha256(b"").hexdigest()
    if not marks:
        return 0, 0, hashlib.sha256(text).hexdigest()
    edges = np.zeros(len(text) + 1, np.int32)
    at, starts = np.array([[m["at"], m["starts"]] for m in marks], np.int64).T
    for back in range(CHOICE):
        begins = at[starts >> back & 1 > 0] - back
        np.add.at(edges, begins, 1)
        np.add.at(edges, begins + LENGTH, -1)
    removed = np.cumsum(edges[:-1]) > 0
    runs = np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)
    left = np.frombuffer(text, np.uint8)[~removed].tobytes()
    return int(removed.sum()), int(runs), hashlib.sha256(left).hexdigest()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [kept_bytes(*row) for row in zip(*(batch[c].to_pylist() for c in ("text", "found", "copy")))]
        removed, runs, digests = zip(*found) if found else ((), (), ())
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_bytes": pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()),
            "kept_sha256": pa.array(digests, pa.string())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text without passages that an earlier document has.

    A byte goes if it lies in a string of 50 bytes (in UTF-8) that also starts in a document with
    a smaller ``doc_id``; texts are judged as they came. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``. A null text is empty, a null id
    the smallest; documents that share an id do not affect each other. No rows give none.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "repeats")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
                        F.xxhash64(text).alias("mark"), text.cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0

    # Later copies of a whole text; the list is stored so that its size is known.
    prints = texts.where(F.octet_length("text") >= LENGTH).select("id", "mark", F.sha2("text", 256).alias("print"))
    firsts = prints.groupBy("print").agg(F.min("id").alias("first"))
    prints.join(firsts, "print").where("id > first").select("id", "mark").distinct().write.parquet(f"{path}/copies")
    copies = spark.read.schema("id long, mark long").parquet(f"{path}/copies")
    originals = texts.join(copies, ["id", "mark"], "left_anti").select("id", "mark", "text")

    parts = max(1, math.ceil(2 * total / CHOICE / ANCHORS_IN_TASK))
    place = F.col("slot") + 1
    bits = (originals.mapInArrow(_contexts(parts), "part int, hashes binary").groupBy("part")
            .applyInArrow(_repeated, "slot long").groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in bits.toLocalIterator():
        at = (row["part"] - 1) * len(row["bits"])
        table[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)

    schema = "context long, after binary, before binary, nearest int, id long, mark long, at long"
    found = (originals.mapInArrow(_tuples(spark.sparkContext.broadcast(table.tobytes())), schema)
             .repartition("context").sortWithinPartitions("context", "after")
             .mapInArrow(_induce, "id long, mark long, at long, starts long")
             .groupBy("id", "mark").agg(F.collect_list(F.struct("at", "starts")).alias("found")))
    marked = found.withColumn("copy", F.lit(False)).unionByName(
        copies.select("id", "mark", F.lit(None).cast("array<struct<at: long, starts: long>>").alias("found"),
                      F.lit(True).alias("copy")))
    return (texts.join(marked, ["id", "mark"], "left")
            .select("doc_id", "text", "found", F.coalesce("copy", F.lit(False)).alias("copy"))
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
