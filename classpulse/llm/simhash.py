"""Near-duplicates by SimHash fingerprints, matched through Golay-code keys."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.components import connected_components

HASH_SEED = 42
# Shingle hashes whose bits are counted at once.
COUNT_SLICE = 1 << 16
# Generator polynomial of the perfect binary Golay code: 23 bits, 12 of them information,
# every word within 3 bits of exactly one codeword.
GOLAY_POLYNOMIAL = 0b101011100011
# A fingerprint's three segments: first bit and width. Each fits a Golay word.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Fingerprints under one key that are compared in pairs; larger groups use midpoints.
PAIRED_GROUP = 24


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNT_SLICE):
        part = hashes[at:at + COUNT_SLICE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), signed=True)


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """Two 64-bit hashes that tell rows apart unless both id and text are equal."""
    return [F.xxhash64(F.lit(k), F.col(id_col).isNull(), id_col, text_col).alias(f"row_key_{k}")
            for k in (0, 1)]


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``row_keys`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(text.as_py(), shingle) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(made, pa.int64())],
                ["doc_id", "row_key_0", "row_key_1", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), *row_keys(id_col, text_col),
                        F.col(text_col).alias("text"))
            .mapInArrow(compute, "doc_id long, row_key_0 long, row_key_1 long, fingerprint long"))


def syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the code's polynomial: 0 for codewords."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= (left >> bit & 1) * (GOLAY_POLYNOMIAL << bit - 11)
    return left


@functools.cache
def nearby_codewords() -> np.ndarray:
    """By syndrome, the changes that lead from a word to its nearby codewords.

    These are the codewords that the word itself, or the word with one bit flipped, decodes
    to: one or six of them. Two words that differ in two bits or fewer have a word within one
    bit of both, so they share one of these codewords.
    """
    flips = np.array([0, *(1 << np.arange(23))])
    pairs = (flips[:, None] ^ flips).ravel()
    patterns = np.unique((pairs[:, None] ^ flips).ravel())
    leader = np.zeros(2048, np.int64)
    leader[syndrome(patterns)] = patterns
    moves = flips ^ leader[np.arange(2048)[:, None] ^ syndrome(flips)]
    found = np.zeros((2048, 6), np.int64)
    for row, move in enumerate(moves):
        distinct = np.unique(move)
        found[row] = np.resize(distinct, 6)
    return found


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that fingerprints at most two bits apart share one: (row of value, key).

    Two differing bits leave one of the three segments equal. A key joins such a segment,
    whole, with the 12 information bits of a codeword near the next segment.
    """
    moves = nearby_codewords()
    several = (moves[:, :1] != moves[:, 1:]).any(axis=1)
    bits = values.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)
             for at, width in SEGMENTS]
    rows, keys = [], []
    for k, exact in enumerate(parts):
        near = parts[(k + 1) % 3]
        remainder = syndrome(near)
        index = (near[:, None] ^ moves[remainder]) >> 11
        key = (k << 34 | exact << 12)[:, None] | index
        used = np.ones(key.shape, bool)
        used[:, 1:] = several[remainder][:, None]
        row, place = np.nonzero(used)
        rows.append(row)
        keys.append(key[row, place])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` (0 to 2) apart.

    Fingerprints that share a Golay key are compared in pairs where few share it. Those in
    larger groups go to midpoints instead: all words within one bit of them. A midpoint is
    shared by 65 fingerprints at most, all within two bits of each other, so even a group of
    any size yields links in proportion to its members and loses none.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = golay_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])],
                                             ["key", "value"])

    group = Window.partitionBy("key")
    shared = (distinct.select("fingerprint").mapInArrow(expand, "key long, value long")
              .withColumn("members", F.count("*").over(group)).where("members > 1").checkpoint())
    small = shared.where(F.col("members") <= PAIRED_GROUP)
    pairs = (small.alias("x").join(small.alias("y"), "key").where("x.value < y.value")
             .where(F.bit_count(F.expr("x.value ^ y.value")) <= max_bits)
             .select(F.col("x.value").alias("a"), F.col("y.value").alias("b")))
    crowded = shared.where(F.col("members") > PAIRED_GROUP).select("value").distinct()
    midpoints = crowded.select("value", F.explode(F.expr(
        "transform(sequence(0, 64), i -> if(i = 64, value, value ^ shiftleft(1L, i)))"))
        .alias("midpoint"))
    balls = (midpoints.groupBy("midpoint").agg(F.collect_set("value").alias("near"))
             .where(F.size("near") > 1))
    # One bit apart means that one of the two is the midpoint itself.
    centre = F.array_min("near") if max_bits == 2 else F.col("midpoint")
    if max_bits < 2:
        balls = balls.where(F.array_contains("near", F.col("midpoint")) & F.lit(max_bits == 1))
    stars = balls.select(centre.alias("a"), F.explode("near").alias("b")).where("a != b")
    return pairs.union(stars)


def group_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    A-Z count as a-z; words are runs of characters other than space and U+0009 to U+000D.
    Texts without words, null ones included, have fingerprint 0 and are linked like others.
    Null ids take part, but name a group only if it has no other.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long), ``component_id``, the
    smallest id of the group, ``root``, the group's smallest fingerprint, and ``row_keys``.
    """
    known = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (known.join(rooted.join(named, "root").select("fingerprint", "root", "component_id"),
                       "fingerprint")
            .select("doc_id", "fingerprint", "component_id", "root", "row_key_0", "row_key_1"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest id's, a null id last.

    Among different texts under that id a hash decides; of equal rows one stays.
    """
    groups = group_near_duplicates(docs, shingle, max_bits, id_col, text_col)
    best = groups.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "row_key_0", "row_key_1")).alias("best"))
    keys = ["row_key_0", "row_key_1"]
    same = Window.partitionBy(*keys).orderBy(*keys)
    return (docs.select(F.struct("*").alias("row"), *row_keys(id_col, text_col))
            .join(best.select("best.row_key_0", "best.row_key_1"), keys)
            .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*"))
