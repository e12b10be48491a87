"""Frequent phrases and how strongly their words belong together.

Texts are cut into pieces at punctuation and into words at blanks. Tasks index shards of their
texts: the words of a shard, as numbers, in a Burrows-Wheeler transform. In it, every phrase is an
interval, and one more word on either side narrows the interval, so all phrases of a shard are
listed with their counts, level by level, without comparing texts. Counts are summed over shards.

A phrase can only be frequent if all of its parts are. After each level, the frequent phrases
are therefore put into a bit table of fixed size, and shards of the next level pass over any phrase
whose parts are not in it. The table can let rare phrases through, never hold a frequent one
back, so results do not depend on it.

Words are told apart by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.session import fresh_path

# Bytes of text that are indexed at once.
SHARD_BYTES = 6_000_000
# Phrases handed to Spark at once.
BATCH_ROWS = 100_000
# Bits of the table of frequent phrases: 8 MB that go to every task.
TABLE_BITS = 1 << 26
LONGEST = 4

# What ends a word, and what also ends a piece.
BLANKS = b" \t"
PUNCTUATION = b".,;:!?\n\x0b\x0c\r"

_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)] = 1
_KIND[list(PUNCTUATION)] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= _MIX[1]
    values ^= values >> np.uint64(27)
    values *= _MIX[2]
    return values ^ (values >> np.uint64(31))


def joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of its beginning and its last word."""
    return mixed(first * _MIX[0] + then)


def find_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in bytes, and whether punctuation lies before each."""
    kind = _KIND[text]
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = kind == 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    marks = np.flatnonzero(kind == 2)
    before = np.searchsorted(marks, starts)
    return starts, ends, np.diff(before, prepend=-1) > 0


def hash_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, eight bytes at a time for all words of a length together."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    left = np.arange(len(starts))
    step = 0
    while len(left):
        at = starts[left] + step
        held = np.ascontiguousarray(eights[at]).view(np.uint64)[:, 0]
        over = np.maximum(8 - (lengths[left] - step), 0).astype(np.uint64) * np.uint64(8)
        hashes[left] = joined(hashes[left], (held << over) >> over)
        step += 8
        left = left[lengths[left] > step]
    return hashes


class WordIndex:
    """Burrows-Wheeler transform of word numbers, for phrases of up to four words.

    Number 0 stands between pieces and belongs to no phrase.
    """

    def __init__(self, words: np.ndarray):
        words = np.append(words, 0)  # so that the word before the first is the last, a gap
        size = int(words.max(initial=0)) + 1
        follows = np.append(words[1:], 0)
        # Phrases have up to four words, so suffixes are put in order by as many.
        two = words.astype(np.int64) * size + follows
        two = np.unique(two, return_inverse=True)[1].astype(np.int64)
        order = np.argsort(two * (int(two.max(initial=0)) + 1) + np.append(two[2:], [0, 0])[:len(two)],
                           kind="stable")
        self.before = np.append(0, words)[order]  # the word before each suffix
        self.after = words[order]
        counts = np.bincount(words, minlength=size)
        self.first = np.cumsum(counts) - counts
        # Where each suffix lies once the word before it is added: words keep their order.
        by_word = np.argsort(self.before, kind="stable")
        self.moved = np.empty(len(words), np.int64)
        held = np.bincount(self.before, minlength=size)
        ranks = np.arange(len(words)) - np.repeat(np.cumsum(held) - held, held)
        self.moved[by_word] = self.first[self.before[by_word]] + ranks

    def single_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and size of the interval of each word, and the word."""
        words = np.arange(1, len(self.first))
        sizes = np.diff(np.append(self.first, len(self.after)))[1:]
        return self.first[1:][sizes > 0], sizes[sizes > 0], words[sizes > 0]

    def extend_left(self, starts: np.ndarray, sizes: np.ndarray):
        """All phrases with one more word in front: start, size, that word, and whose interval."""
        owner = np.repeat(np.arange(len(starts)), sizes)
        rows = np.arange(len(owner)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        held = self.before[rows] > 0
        owner, rows = owner[held], rows[held]
        key = owner * len(self.first) + self.before[rows]
        order = np.argsort(key, kind="stable")
        begins = np.flatnonzero(np.diff(key[order], prepend=-1))
        leading = rows[order[begins]]
        return (self.moved[leading], np.diff(np.append(begins, len(order))),
                self.before[leading], owner[order[begins]])


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(TABLE_BITS)).astype(np.int64)


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = slots(hashes)
    return (table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _shards(batches: Iterator[pa.RecordBatch],
            most_bytes: int = SHARD_BYTES) -> Iterator[tuple[str, np.ndarray]]:
    """Texts of one language, one after the other with a line break between, in lower case."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def shard(lang: str) -> tuple[str, np.ndarray]:
        sizes.pop(lang)
        return lang, _LOWER[np.frombuffer(b"\n".join(held.pop(lang)), np.uint8)]

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            held.setdefault(lang, []).append(text.as_py())
            sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1]) + 1
            if sizes[lang] >= most_bytes:
                yield shard(lang)
    for lang in list(held):
        yield shard(lang)


def _hashed(lang: str, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Word hashes that differ between languages."""
    name = np.frombuffer(lang.encode(), np.uint8)
    language = hash_words(name, np.array([0]), np.array([len(name)]))
    return joined(np.broadcast_to(language, len(starts)), hash_words(text, starts, ends))


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every shard's words with their text and count."""
    for lang, text in _shards(batches):
        starts, ends, _ = find_words(text)
        hashes, first, held = np.unique(_hashed(lang, text, starts, ends), return_index=True,
                                        return_counts=True)
        lengths = ends[first] - starts[first]
        offsets = np.append(0, np.cumsum(lengths))
        letters = text[np.arange(offsets[-1]) + np.repeat(starts[first] - offsets[:-1], lengths)]
        names = pa.Array.from_buffers(pa.string(), len(first), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
        yield _phrases(lang, [hashes], hashes, held).append_column("word", names)


def _phrases(lang: str, words: list[np.ndarray], hashes: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
    """Phrases as the hashes of their words, eight bytes each, one after the other."""
    keys = np.stack(words, axis=1) if len(hashes) else np.zeros((0, len(words)), np.uint64)
    keys = pa.Array.from_buffers(pa.binary(8 * len(words)), len(keys), [
        None, pa.py_buffer(np.ascontiguousarray(keys))]).cast(pa.binary())
    return pa.record_batch({"lang": pa.array([lang] * len(hashes), pa.string()), "words": keys,
                            "slot": pa.array(slots(hashes)), "held": pa.array(held.astype(np.int64))})


def _list_phrases(length: int, tables):
    """Phrases of ``length`` words whose parts are all in the tables of the levels before."""
    def enumerate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = [np.frombuffer(t.value, np.uint8) for t in tables]
        for lang, text in _shards(batches):
            starts, ends, opens = find_words(text)
            hashes = _hashed(lang, text, starts, ends)
            known = _in_table(frequent[0], hashes)
            names, numbers = np.unique(hashes[known], return_inverse=True)
            names = np.append(np.uint64(0), names)
            words = np.zeros(len(hashes), np.int64)
            words[known] = numbers + 1
            words = np.insert(words, np.flatnonzero(opens), 0)
            words = words[(words > 0) | (np.append(words[1:], 0) > 0)]  # one gap is enough
            index = WordIndex(words)
            begin, size, first = index.single_words()
            phrase = [first]
            for level in range(2, length + 1):
                begin, size, word, owner = index.extend_left(begin, size)
                phrase = [word, *(p[owner] for p in phrase)]
                # The rest of the phrase was looked up a level before.
                if 2 < level:
                    keep = _in_table(frequent[level - 2], phrase_hash([names[p] for p in phrase[:-1]]))
                    begin, size, phrase = begin[keep], size[keep], [p[keep] for p in phrase]
                if level < length:
                    keep = _in_table(frequent[level - 1], phrase_hash([names[p] for p in phrase]))
                    begin, size, phrase = begin[keep], size[keep], [p[keep] for p in phrase]
            found = [names[p] for p in phrase]
            for k in range(0, max(len(size), 1), BATCH_ROWS):
                part = [word[k:k + BATCH_ROWS] for word in found]
                yield _phrases(lang, part, phrase_hash(part), size[k:k + BATCH_ROWS])
    return enumerate_shards


def phrase_hash(words: list[np.ndarray]) -> np.ndarray:
    whole = words[0]
    for word in words[1:]:
        whole = joined(whole, word)
    return whole


def _frequency_table(counts: DataFrame) -> bytes:
    """A bit for the slot of every phrase in ``counts``."""
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    place = F.col("slot") + 1
    for row in counts.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
        at = (row["part"] - 1) * len(row["bits"])
        table[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return table.tobytes()


def count_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur ``least`` times in their language.

    Returns ``lang``, ``words`` (the hashes of its words) and ``held`` for phrases, and
    ``lang``, ``words``, ``word`` and ``held`` for all single words, rare ones included. A null
    language is ``und``; null and empty texts have no words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    path = fresh_path(spark, "phrases")
    schema = "lang string, words binary, slot long, held long"
    (texts.mapInArrow(_list_words, f"{schema}, word string").groupBy("lang", "words", "slot")
     .agg(F.sum("held").alias("held"), F.min("word").alias("word")).write.parquet(f"{path}/words"))
    words = spark.read.parquet(f"{path}/words")
    frequent = words.where(F.col("held") >= least)
    found, tables = frequent.select("lang", "words", "held"), []
    for length in range(2, LONGEST + 1):
        tables.append(spark.sparkContext.broadcast(_frequency_table(frequent)))
        (texts.mapInArrow(_list_phrases(length, tables), schema).groupBy("lang", "words", "slot")
         .agg(F.sum("held").alias("held")).where(F.col("held") >= least)
         .write.parquet(f"{path}/phrases-{length}"))
        frequent = spark.read.parquet(f"{path}/phrases-{length}")
        found = found.unionByName(frequent.select("lang", "words", "held"))
    return found, words


def _part(start: str, length: str) -> Column:
    return F.expr(f"substring(words, int(8 * ({start}) + 1), int(8 * ({length})))")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """Each language's phrases of two to four words that hold together best.

    A phrase's score at a cut is 2,000,000 x its count / (count of the first part + count of the
    rest), rounded down; the weakest cut counts, the first of equal ones. Phrases that mostly
    (``covered`` percent) occur inside one longer frequent phrase are left out. Returns the first
    ``top`` of each language by score, count and text: ``lang``, ``rank``, ``phrase``, ``a`` (its
    count), ``l`` and ``r`` (those of the two parts), ``n`` (all words of the language), ``score``.
    """
    counts, words = count_phrases(docs, least)
    phrases = counts.where(F.length("words") > 8).withColumn("size", F.expr("length(words) div 8"))
    # A phrase one word longer is at least as frequent as any still longer one around it.
    longer = phrases.where("size > 2").select("lang", "held", F.explode(F.array(
        _part("0", "size - 1"), _part("1", "size - 1"))).alias("words"))
    longer = longer.groupBy("lang", "words").agg(F.max("held").alias("longer"))
    kept = (phrases.join(longer, ["lang", "words"], "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("held") * covered, F.lit(True))))
    cuts = kept.select("lang", "words", "held", "size",
                       F.explode(F.expr("sequence(1, int(size) - 1)")).alias("cut"))
    for name, part in (("l", _part("0", "cut")), ("r", _part("cut", "size - cut"))):
        held = counts.select("lang", F.col("words").alias("part"), F.col("held").alias(name))
        cuts = cuts.withColumn("part", part).join(held, ["lang", "part"]).drop("part")
    score = F.expr("CAST(held AS decimal(20, 0)) * 2000000 div (l + r)")
    scored = cuts.groupBy("lang", "words", "held").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    spelled = (scored.select("*", F.posexplode(F.expr(
        "transform(sequence(0, int(length(words) div 8) - 1), k -> substring(words, 8 * k + 1, 8))"))
        .alias("at", "one")).join(words.select("lang", F.col("words").alias("one"), "word"), ["lang", "one"])
        .groupBy("lang", "words", "held", "weakest").agg(F.array_join(F.array_sort(
            F.collect_list(F.struct("at", "word"))).getField("word"), " ").alias("phrase")))
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("held"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("held").alias("n"))
    return (spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("held").alias("a"),
        "weakest.l", "weakest.r", "n", "weakest.score"))
