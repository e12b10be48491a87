"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``) to the smallest node it is connected to.

    Alternates two steps until the links stop changing: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Each step is a minimum per
    node and a join, so a node with very many neighbours is never gathered in one place,
    and the number of steps grows with the logarithm of the longest chain.

    Returns ``node`` and ``root``; a root maps to itself. Self links are ignored.
    """
    edges = _ordered(links.select("a", "b"))
    state = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        last, state = state, tuple(edges.agg(
            F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == last:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(edges.select("b", "b").distinct()))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, with the larger node as ``a``."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    smaller = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"),
                                                           F.col("m").alias("b"))
    return _ordered(smaller.union(least))
