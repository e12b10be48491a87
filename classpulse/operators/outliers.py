"""The outlier vote: rare classes with extreme attendance are removed before modelling.

A class is rare when it lies in the long tail of the class frequency table: past the
point where the most frequent classes cover 95% of cleaned sessions. A rare class is
a candidate in a dimension (room, class type, instructor, slot) when its median
attendance in some group of that dimension sits at or beyond the group's 10%-90%
band; it is removed when at least three dimensions agree.

With ``by`` columns (one run date among many, say) every step works within each of
their groups, so that many votes are taken in the same jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.quantiles import exact_median, exact_quantiles

# Dimensions of the vote: the name used in results and the cleaned-session column.
VOTE_DIMENSIONS = ["classroom", "class_type", "instructor", "slot"]


def class_frequency(clean: DataFrame, by: Sequence[str] = (),
                    weight: str | None = None) -> DataFrame:
    """Sessions and share per lower-cased class name; N counts null names too.

    With ``weight``, a row stands for that many sessions.
    """
    held = F.sum(weight) if weight else F.count("*")
    totals = clean.groupBy(*by).agg(held.alias("_total"))
    counts = (clean.where(F.col("class_name").isNotNull())
              .groupBy(*by, F.lower("class_name").alias("class_key"))
              .agg(held.alias("sessions")))
    counts = (counts.join(F.broadcast(totals), list(by)) if by
              else counts.withColumn("_total", F.lit(totals.first()["_total"]).cast("bigint")))
    return counts.withColumn("share", F.col("sessions") / F.col("_total").cast("double"))


def running_totals(df: DataFrame, value: str, order: list[F.Column],
                   rows_per_task: int = 1_000_000) -> DataFrame:
    """Add ``running``: the sum of ``value`` over this row and every row before it in
    ``order``, as a distributed prefix sum.

    The rows are range-partitioned in that order, each range's total is collected
    (one number per range), and a window within each range adds its offset, so no
    task holds more than about ``rows_per_task`` rows.
    """
    spark = df.sparkSession
    parts = max(1, -(-df.count() // rows_per_task))
    ranged = (df.repartitionByRange(parts, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    totals = sorted((r["_range"], r["t"]) for r in
                    ranged.groupBy("_range").agg(F.sum(value).alias("t")).collect())
    offsets, acc = [], 0
    for part, total in totals:
        offsets.append((int(part), int(acc)))
        acc += total
    offset_df = F.broadcast(spark.createDataFrame(offsets, "_range int, _offset bigint"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(offset_df, "_range")
            .withColumn("running", F.col("_offset") + F.sum(value).over(within))
            .drop("_range", "_offset"))


def long_tail_classes(frequency: DataFrame, tail_share: Fraction = Fraction(95, 100),
                      by: Sequence[str] = ()) -> DataFrame:
    """Classes past the point where the most frequent ones cover ``tail_share`` of N.

    Ordered by sessions descending, ties by name in code-point order; the class that
    crosses the line is included. The comparison is made in integers.
    """
    running = running_totals(frequency, "sessions", [
        *[F.col(c) for c in by], F.col("sessions").desc(), F.col("class_key").asc()])
    if by:
        before = running.groupBy(*by).agg(F.min(F.expr("running - sessions")).alias("_before"))
        running = running.join(F.broadcast(before), list(by)).withColumn(
            "running", F.col("running") - F.col("_before"))
    num, den = tail_share.numerator, tail_share.denominator
    return (running.where(F.col("running") * F.lit(den) > F.col("_total") * F.lit(num))
            .select(*by, "class_key", "sessions", "running"))


def tail_sessions(clean: DataFrame, tail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cleaned sessions of long-tail classes, class name in stored case."""
    keys = tail.select(*by, F.col("class_key").alias("_key"))
    return (clean.withColumn("_key", F.lower("class_name"))
            .join(keys, [*by, "_key"], "left_semi").select(*clean.columns))


def long_form(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (session, dimension) with that dimension's value."""
    kept = [*by, "session_id", "class_name", "head_count"]
    return (clean.select(*kept, *VOTE_DIMENSIONS)
            .unpivot(kept, VOTE_DIMENSIONS, "dimension", "value")
            .where(F.col("value").isNotNull()))


def quantile_bands(clean: DataFrame, lower: float = 0.1, upper: float = 0.9,
                   by: Sequence[str] = ()) -> DataFrame:
    """The ``lower`` and ``upper`` head-count quantiles per (dimension, value)."""
    return exact_quantiles(long_form(clean, by), [*by, "dimension", "value"], "head_count",
                           {"hc_lower": lower, "hc_upper": upper})


def tail_medians(clean: DataFrame, tail: DataFrame, bands: DataFrame,
                 by: Sequence[str] = ()) -> DataFrame:
    """Median head count of each rare class per (dimension, value), beside the band."""
    rare = long_form(tail_sessions(clean, tail, by), by).where(F.col("class_name").isNotNull())
    medians = exact_median(rare, [*by, "dimension", "value", "class_name"], "head_count",
                           "median_head_count")
    return (medians.join(bands, [*by, "dimension", "value"], "left")
            .select(*by, "dimension", "value", "class_name", "median_head_count",
                    "hc_lower", "hc_upper"))


def outlier_candidates(medians: DataFrame, digits: int = 9,
                       by: Sequence[str] = ()) -> DataFrame:
    """(dimension, class) pairs with a median at or beyond the band in some group."""
    m = F.round("median_head_count", digits)
    flagged = (m >= F.round("hc_upper", digits)) | (m <= F.round("hc_lower", digits))
    return medians.where(flagged).select(*by, "dimension", "class_name").distinct()


def outlier_vote(candidates: DataFrame, min_votes: int = 3,
                 by: Sequence[str] = ()) -> DataFrame:
    """Classes flagged in at least ``min_votes`` distinct dimensions."""
    return (candidates.groupBy(*by, "class_name")
            .agg(F.count_distinct("dimension").cast("int").alias("votes"))
            .where(F.col("votes") >= min_votes))


def voted_out_classes(clean: DataFrame, tail_share: Fraction = Fraction(95, 100),
                      lower: float = 0.1, upper: float = 0.9, min_votes: int = 3,
                      digits: int = 9, by: Sequence[str] = ()) -> DataFrame:
    """The whole vote on cleaned sessions: the classes to remove, with their votes."""
    tail = long_tail_classes(class_frequency(clean, by), tail_share, by)
    medians = tail_medians(clean, tail, quantile_bands(clean, lower, upper, by), by)
    return outlier_vote(outlier_candidates(medians, digits, by), min_votes, by)


def prune_rare_outliers(clean: DataFrame, voted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All cleaned sessions except those of voted-out classes (exact, case-sensitive)."""
    keys = [*by, "class_name"]
    return clean.join(voted.select(*keys), keys, "left_anti").select(*clean.columns)
