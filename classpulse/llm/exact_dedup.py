"""Exact duplicates, with frequent texts settled before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# White space that makes no difference between two texts: space and U+0009 to U+000D.
IGNORED_SPACE = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space, as lower-case hex."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), IGNORED_SPACE, ""), 256)


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          frequent: int = 512, tracked: int = 8192) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays.

    Of rows with equal text, the one with the most characters stays, then the smallest id;
    a null id comes last. A null text counts as empty. Rows that share text, length and id
    are interchangeable, and one of them stays.

    A Misra-Gries sketch names up to ``frequent`` digests that may fill much of the table.
    Their winners are found exactly and broadcast (at most ``frequent`` rows), so their
    copies are marked where they are read. All other digests are grouped by one shuffle.

    Returns ``row`` (the input row), ``text_sha256``, ``keep_id``, ``group_size`` and
    ``kept``. ``docs`` is read four times, so pass a stored table.
    """
    text = F.col(text_col)
    rows = docs.select(F.struct("*").alias("row"), text_digest(text).alias("text_sha256"),
                       F.struct(-F.char_length(F.coalesce(text, F.lit(""))).alias("shorter"),
                                F.col(id_col).isNull().alias("unnamed"),
                                F.col(id_col).alias("id")).alias("rank"))
    suspects = (rows.select(F.expr(f"approx_top_k(text_sha256, {frequent}, {tracked})").alias("top"))
                .select(F.explode("top.item").alias("text_sha256")))
    winners = (rows.select("text_sha256", "rank")
               .join(F.broadcast(suspects), "text_sha256")
               .groupBy("text_sha256")
               .agg(F.min("rank").alias("best"), F.count("*").alias("copies"))
               .where("copies > 1").checkpoint())
    known = rows.join(F.broadcast(winners), "text_sha256", "left")
    beaten = F.col("best").isNotNull() & (F.col("rank") != F.col("best"))
    removed = known.where(beaten).select(
        "row", "text_sha256", F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.lit(False).alias("kept"))
    group = Window.partitionBy("text_sha256")
    first = group.orderBy("rank")
    settled = known.where(~beaten).select(
        "row", "text_sha256", F.first("rank").over(first)["id"].alias("keep_id"),
        F.coalesce("copies", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(first) == 1).alias("kept"))
    return removed.unionByName(settled)
