"""Document fingerprints from the words that follow common words.

A common word is an anchor; the next content words after it, common words skipped, form a
signature with it. Text added around a passage (menus, lists, notices) has few anchors, so
the set of signatures follows the prose. Which words are common is learned from the corpus.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.session import stored

WORD = re.compile(r"\w+")
HASH_DIGITS = 8
# Content words without an anchor after which one word in four counts as an anchor.
LONGEST_GAP = 6
# Different words whose sums a task keeps before it hands them on.
WORDS_HELD = 200_000
# Words of texts that are counted together.
WORDS_AT_ONCE = 100_000


def _added(places: dict[str, int], sums: np.ndarray, words: list[str], sizes: list[int],
           weights: list[float], count_texts: bool) -> np.ndarray:
    """``sums`` with these texts: for each word its shares of them and, if asked for, how many it is in."""
    at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
    weight, width = np.array(weights), len(places)
    now = np.zeros((2, width))
    now[0] = np.bincount(at, np.repeat(weight / sizes, sizes), width)
    if count_texts:
        pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes) * width + at)
        now[1] = np.bincount(pairs % width, weight[pairs // width], width)
    now[:, :sums.shape[1]] += sums
    return now


def _word_shares(anchors: Collection[str], covered: float, left_out: float = 0.0):
    """Adds up words' shares of the texts of which ``anchors`` make up less than ``covered``.

    A text counts by its ``weight``. ``read`` is the number of texts that a row sums up; the row
    without a word is about all of them. Words that make up less than ``left_out`` of the texts of a
    row are left out, unless some have other weights than 1, and ``texts`` is then not worked out.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = defaultdict(count().__next__)
        sums, read, held, plain = np.zeros((2, 0)), 0, 0.0, True
        words, sizes, weights = [], [], []

        def found() -> pa.RecordBatch:
            kept = np.flatnonzero(sums[0] >= left_out * read) if left_out and plain else np.arange(len(places))
            names = pa.array(places, pa.string()).take(pa.array(kept))
            return pa.record_batch([
                pa.concat_arrays([pa.array([""]), names]), pa.array(np.r_[held, sums[0][kept]]),
                pa.array(np.r_[held, sums[1][kept]]), pa.array(np.full(len(kept) + 1, read))],
                names=["word", "share", "texts", "read"])

        for batch in batches:
            for text, weight in zip(batch["text"], batch["weight"].to_pylist()):
                more = WORD.findall(text.as_py().lower())
                if not more or (anchors and sum(map(anchors.__contains__, more)) >= covered * len(more)):
                    continue
                words += more
                sizes.append(len(more))
                weights.append(weight)
                read, held, plain = read + 1, held + weight, plain and weight == 1
                if len(words) >= WORDS_AT_ONCE:
                    sums = _added(places, sums, words, sizes, weights, not left_out)
                    words, sizes, weights = [], [], []
                    if len(places) > WORDS_HELD:
                        yield found()
                        places = defaultdict(count().__next__)
                        sums, read, held, plain = np.zeros((2, 0)), 0, 0.0, True
        if words:
            sums = _added(places, sums, words, sizes, weights, not left_out)
        yield found()
    return add_up


def _common_words(texts: DataFrame, anchors: Collection[str], covered: float,
                  least_share: float) -> tuple[float, set[str]]:
    """How many texts ``anchors`` don't cover, and the common words of these.

    Tasks first leave out words that are rare among their texts. What those could add to a word is
    known, and only where it could decide whether a word is common, all words are counted.
    """
    # Shares add up to one a text, so only so many words can have the least share.
    most = math.ceil(1 / least_share) + 2
    for left_out in (least_share / 20, 0.0):
        top = (texts.mapInArrow(_word_shares(anchors, covered, left_out),
                                "word string, share double, texts double, read long")
               .groupBy("word").agg(F.sum("share").alias("share"), F.round(F.sum("texts"), 3).alias("texts"),
                                    F.sum("read").alias("read"))
               .orderBy(F.col("word") != "", F.desc(F.col("share") - left_out * F.col("read")), "word")
               .limit(most + 1).collect())
        held, read = next(((r["texts"], r["read"]) for r in top if r["word"] == ""), (0, 0))
        least = least_share * held
        common = {r["word"] for r in top if r["word"] and r["share"] >= least and (left_out or r["texts"] > 2)}
        possible = {r["word"] for r in top if r["word"] and r["share"] + left_out * (read - r["read"]) >= least}
        # A word that makes up more than two texts is in more than two.
        if not held or (least > 2 and common == possible and len(possible) < most):
            break
    return held, common


def learn_anchors(docs: DataFrame, text_col: str = "text", least_share: float = 0.01,
                  covered: float = 0.1) -> frozenset[str]:
    """The common words of every language in ``docs``, from all its different texts.

    A word is common if it makes up ``least_share`` of a text on average and is in more than two. Texts of which these
    words make up less than ``covered`` are in another language, or none: the search goes on
    among them until it finds no more words, so a language's share of the corpus hardly matters.
    Groups of fewer than 1 in 100 texts are left out. The copies of a text count as one. An empty
    table has no common words.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("_key"))
    copied = stored(texts.groupBy("_key").agg(F.count("*").alias("_copies")).where("_copies > 1"), "copied-texts")
    # One more row per copied text takes its other copies off again, so no search has to look them up.
    surplus = texts.join(copied, "_key").groupBy("_key").agg(
        F.any_value("text").alias("text"), (1.0 - F.any_value("_copies")).alias("weight"))
    texts = texts.select("text", F.lit(1.0).alias("weight")).unionByName(
        stored(surplus.select("text", "weight"), "surplus-copies"))
    anchors: frozenset[str] = frozenset()
    first = None
    while True:
        held, found = _common_words(texts, anchors, covered, least_share)
        first = first or held
        if not held or held * 100 < first or found <= anchors:
            return anchors
        anchors |= found


def signatures(text: str | None, anchors: Collection[str], chain: int = 2) -> set[str]:
    """The text's signatures as hashes of eight hex digits each.

    The start of a text is an anchor too. In a stretch without common words, such as a list,
    words chosen by their hash take their place, so an inserted word changes only the
    signatures around it. A text without words has no signature.
    """
    words = WORD.findall((text or "").lower())
    content: list[str] = []
    spots, gap = [("", 0)] if words else [], 0
    for word in words:
        if word in anchors:
            spots.append((word, len(content)))
            gap = 0
            continue
        if gap >= LONGEST_GAP and zlib.crc32(word.encode()) % 4 == 0:
            spots.append(("", len(content)))
            gap = 0
        content.append(word)
        gap += 1
    content = content or words
    return {f"{zlib.crc32(' '.join((anchor, *content[at:at + chain])).encode()):08x}"
            for anchor, at in spots}


def text_fingerprint(text: str | None, anchors: Collection[str], chain: int = 2) -> str:
    """The text's signatures in order, as one string."""
    return "".join(sorted(signatures(text, anchors, chain)))


def signature_set(fingerprint: str) -> set[str]:
    return {fingerprint[at:at + HASH_DIGITS] for at in range(0, len(fingerprint), HASH_DIGITS)}


def set_likeness(one: str, other: str) -> float:
    """Jaccard similarity of two fingerprints; two empty ones are equal."""
    if one == other:
        return 1.0
    a, b = signature_set(one), signature_set(other)
    shared = len(a & b)
    return shared / (len(a) + len(b) - shared)


def spot_fingerprint(text: Column, anchors: Collection[str], chain: int = 2) -> Column:
    """A text's fingerprint: its signatures in order, as one string (empty without words)."""
    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), anchors, chain) for t in texts), pa.string())

    return compute(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are (0 to 1). A null fingerprint is like no other."""
    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array((set_likeness(a.as_py(), b.as_py()) if a.is_valid and b.is_valid else 0.0
                         for a, b in zip(ones, others)), pa.float64())

    return compare(one, other)
