"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each of its places a binary classifier,
built on letter trigrams, tells the languages with +1 from those with -1. A text gets the
language whose codeword disagrees least with the classifiers' answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# ASCII characters other than letters count as a space.
TO_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
# Languages up to which every way to divide them in two gets a classifier.
EXHAUSTIVE = 6
SMOOTHING = 0.5
# Bytes of a text whose trigrams are counted at once.
COUNT_SLICE = 1 << 20


def trigram_counts(text: str, buckets: int) -> np.ndarray:
    """How often the text's lower-cased byte trigrams fall in each hash bucket."""
    letters = TO_LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    counts = np.zeros(buckets)
    for at in range(0, len(letters) - 2, COUNT_SLICE):
        part = letters[at:at + COUNT_SLICE + 2].astype(np.uint32)
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        code = code[code != 0x202020]
        counts += np.bincount((code * np.uint32(2654435761) >> np.uint32(12)) % buckets,
                              minlength=buckets)
    return counts


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 per language: all divisions in two, or for many languages the
    best-separated of a number of random codes."""
    if languages <= EXHAUSTIVE:
        columns = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(columns >> np.arange(languages)[:, None] & 1, 1, -1)
    draw = np.random.default_rng(seed)
    width = int(np.ceil(10 * np.log2(languages)))
    codes = [draw.choice([-1, 1], (languages, width)) for _ in range(50)]
    return max(codes, key=lambda c: -(c @ c.T - 2 * width * np.eye(languages)).max())


@dataclass
class LanguageModel:
    """Languages with their codewords and the classifiers of the codewords' places."""

    languages: list[str]
    codes: np.ndarray  # language x place
    log_odds: np.ndarray  # bucket x place
    scale: np.ndarray  # usual size of each classifier's answer
    weights: np.ndarray  # language x place: how surely the place is answered right

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and, from 0 to 1, how far the next best codeword is from it."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        counts = trigram_counts(text, len(self.log_odds))
        answers = counts @ self.log_odds / max(counts.sum(), 1) / self.scale
        losses = (self.weights * np.exp(-self.codes * answers)).sum(axis=1)
        best, second = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], float(1 - losses[best] / losses[second])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    buckets: int = 8192) -> LanguageModel:
    """Build the classifiers from the trigram counts of all labelled texts.

    Rows with a null text or language teach nothing. Only the summed counts, ``buckets``
    per language, reach the driver. Every language weighs the same, however many texts it has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[lang] = held.get(lang, 0) + trigram_counts(text.as_py(), buckets)
        for lang, counts in held.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                 pa.array(counts[used].astype(np.int64))], ["lang", "bucket", "n"])

    totals = (labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
              .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = (totals.pivot_table(index="lang", columns="bucket", values="n", fill_value=0)
              .reindex(columns=range(buckets), fill_value=0).sort_index())
    smoothed = counts.to_numpy(float) + SMOOTHING
    chances = smoothed / smoothed.sum(axis=1, keepdims=True)
    codes = codewords(len(chances))
    side = np.stack([(codes == s) / np.maximum((codes == s).sum(axis=0), 1) for s in (1, -1)])
    log_odds = np.log(chances.T @ side[0]) - np.log(chances.T @ side[1])
    expected = chances @ log_odds * codes
    scale = np.maximum(np.abs(expected).sum(axis=0) / max(len(codes), 1), 1e-9)
    weights = np.maximum(expected / scale, 0.05)
    return LanguageModel(counts.index.tolist(), codes, log_odds, scale,
                         weights / weights.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       ambiguous_below: float = 0.03) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` beside ``row``, the input row.

    A text that is null or has no letter is ``und`` with score 0. ``ambiguous`` marks it
    and texts whose two best codewords are nearly as good.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())],
                                          ["lang_pred", "score"])

    return (docs.select(F.struct("*").alias("row"), predict(F.col(text_col)).alias("found"))
            .select("row", "found.lang_pred", "found.score",
                    (F.col("found.score") < ambiguous_below).alias("ambiguous")))
