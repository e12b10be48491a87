"""Token counts of a corpus for every context limit, from one exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.tokens import text_encoder


def encoded_lengths(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """One row per document: ``length``, its number of tokens (0 for a null text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            lengths = [len(ids) for ids in encoder.encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    return docs.select(text_col).mapInArrow(count, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Exact counts per length, with sums that answer any context limit.

    One row for each ``length`` that occurs (nulls are left out), with ``documents`` of that
    length. Reading the row as a context limit: ``documents_over`` are longer,
    ``tokens_over`` is what those hold, ``tokens_within`` is the total when each document is
    cut to the limit, ``tokens_lost`` what the cut removes, and ``share_within`` the share
    of documents that fit whole, so the first row with a share of at least q holds the
    q-quantile. Between two lengths that occur, ``documents_over`` does not change and
    ``tokens_within`` grows by it with each token of the limit.

    The sums run over the distinct lengths only, which the longest document bounds.
    """
    counts = (lengths.where(F.col("length").isNotNull())
              .groupBy("length").agg(F.count("*").alias("documents")))
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("length")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("length") * F.col("documents")
    over = F.coalesce(F.sum("documents").over(longer), F.lit(0))
    tokens_over = F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    return counts.select(
        "length", "documents", over.alias("documents_over"), tokens_over.alias("tokens_over"),
        F.sum("documents").over(everything).alias("all_documents"),
        F.sum(tokens).over(everything).alias("all_tokens"),
    ).select(
        "length", "documents", "documents_over", "tokens_over",
        (F.col("all_tokens") - F.col("tokens_over")
         + F.col("length") * F.col("documents_over")).alias("tokens_within"),
        (F.col("tokens_over") - F.col("length") * F.col("documents_over")).alias("tokens_lost"),
        (1 - F.col("documents_over") / F.col("all_documents")).alias("share_within"))
