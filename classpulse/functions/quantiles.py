"""Exact and approximate quantile aggregates that stay compact under skew.

An exact ``percentile`` keeps a map of distinct value -> count per group. Counting
equal ``(keys, value)`` rows first, with a map-side combine, bounds what reaches each
group by the number of distinct values rather than by the number of rows, so a key
that holds a third of all rows costs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    quantiles: dict[str, float], weight: str | None = None) -> DataFrame:
    """Interpolated quantiles of ``value`` per ``keys``, one column per entry of ``quantiles``.

    A quantile q of n sorted values x0..x(n-1) is taken at position q(n-1),
    interpolating linearly, as Spark's ``percentile`` does. Rows are pre-counted
    (or pre-summed by ``weight``, an integer column) before the percentile.
    """
    freq = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(freq.cast("bigint").alias("_freq")))
    return counted.groupBy(*keys).agg(*[
        F.percentile(F.col(value), F.lit(q), F.col("_freq")).alias(name)
        for name, q in quantiles.items()])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str,
                 weight: str | None = None) -> DataFrame:
    """Median per group; for an even count it is the mean of the two middle values."""
    return exact_quantiles(df, keys, value, {name: 0.5}, weight)


def spread_median(df: DataFrame, keys: Sequence[str], value: str, name: str,
                  weight: str | None = None, ranges: int = 64) -> DataFrame:
    """Exact median for a few groups of very many values, such as one per week.

    No task sorts a whole group. A quantile sketch of the distinct values cuts them into
    ``ranges`` that hold about as many each, however far apart the values lie; only the
    range that holds the middle is put in order. One row per group is broadcast.
    """
    keys = list(keys)
    freq = F.count("*") if weight is None else F.sum(weight)
    counted = (df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"),
                                                         *([weight] if weight else []))
               .groupBy(*keys, "_v").agg(freq.alias("_k")))
    placed = value_ranges(counted, keys, ranges)
    in_order = Window.partitionBy(*keys).orderBy("_range")
    middle = (placed.groupBy(*keys, "_range", "_n").agg(F.sum("_k").alias("_held"))
              .withColumn("_before", F.sum("_held").over(in_order) - F.col("_held"))
              .where("_before + _held > (_n - 1) div 2 AND _before <= _n div 2")
              .select(*keys, "_range", "_before"))
    ranked = placed.join(F.broadcast(middle), [*keys, "_range"]).withColumn(
        "_to", F.col("_before") + F.sum("_k").over(
            Window.partitionBy(*keys, "_range").orderBy("_v")))
    return ranked.groupBy(*keys).agg(F.expr(
        "(min(_v) FILTER (WHERE _to > (_n - 1) div 2) + min(_v) FILTER (WHERE _to > _n div 2)) / 2")
        .alias(name))


def value_ranges(counted: DataFrame, keys: Sequence[str], ranges: int) -> DataFrame:
    """Add ``_range``, the range of ``_v`` among its group's, and ``_n``, the sum of ``_k``."""
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    cuts = counted.groupBy(*keys).agg(F.percentile_approx("_v", shares, 50 * ranges).alias("_cuts"),
                                      F.sum("_k").alias("_n"))
    return counted.join(F.broadcast(cuts), list(keys)).withColumn(
        "_range", F.size(F.filter("_cuts", lambda cut: cut < F.col("_v")))).drop("_cuts")


def approx_median(value: str | Column, accuracy: int = 10_000) -> Column:
    """A median from a bounded-memory sketch; the result is one of the input values.

    With the default accuracy the rank error is at most 1/10,000 of the group size.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(col, 0.5, accuracy)
