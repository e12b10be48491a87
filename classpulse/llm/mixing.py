"""Mixing sources to target weights by temperature."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Above this many (source, block) rows the plan is joined without a broadcast hint.
BROADCAST_ROWS = 500_000


def bisect_exponent(reached: Callable[[float], bool]) -> float:
    """The largest exponent in 0 to 1 at which ``reached`` holds, if it holds from 0 up to there."""
    if reached(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if reached(middle) else (low, middle)
    return low


def temperature_weights(shares: list[float], target_entropy: float | None = None,
                        max_repeats: float | None = None) -> list[float]:
    """Weights proportional to ``share ** exponent``, summing to 1.

    ``target_entropy`` (0 to 1, as a fraction of the entropy of equal weights) takes the
    exponent nearest to 1 whose weights are at least that even. ``max_repeats`` takes the
    smallest exponent at which no source is read more than that often while the largest is
    read once. Exactly one of them must be given.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")

    def weights(exponent: float) -> list[float]:
        powers = [s ** exponent for s in shares]
        return [p / sum(powers) for p in powers]

    def evenness(exponent: float) -> float:
        return -sum(w * math.log(w) for w in weights(exponent)) / math.log(len(shares))

    if len(shares) < 2:
        return [1.0] * len(shares)
    if max_repeats is None:
        return weights(bisect_exponent(lambda x: evenness(x) >= target_entropy))
    spread = max(shares) / min(shares)
    return weights(1 - bisect_exponent(lambda x: spread ** x <= max_repeats))


def mix_sources(docs: DataFrame, target_entropy: float | None = None,
                max_repeats: float | None = None, budget: float | None = None, seed: int = 7,
                blocks: int = 256, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Repeat or thin out sources until their token shares meet temperature weights.

    Tokens are runs of visible characters. ``budget`` is the number of tokens to emit; by
    default the smallest that uses every document at least once. Each source is dealt into
    ``blocks`` by a hash. It is read in whole passes and one partial pass, which takes blocks
    in a seeded order until the source's budget is met, to within half a block. Every pass
    has its own order.

    A null source is a source of its own. Documents without tokens follow their block.
    Repeated rows are emitted once each per pass.

    Returns one row for each time a document is read: ``row`` (the input row), ``source``,
    ``tokens``, ``weight`` of the source, ``pass`` (from 0) and ``position`` (0 to 1), the
    part of the source's budget that comes before the block; ordering by it interleaves the
    sources at their weights.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.length(text)), F.lit(blocks))
        .cast("int").alias("block"))
    totals = rows.groupBy("source", "block").agg(F.sum("tokens").alias("held")).checkpoint()
    sources = [r for r in totals.groupBy("source").agg(F.sum("held").alias("held")).collect()]
    filled = [r for r in sources if r.held]
    everything = sum(r.held for r in filled)
    weights = temperature_weights([r.held / everything for r in filled],
                                  target_entropy, max_repeats)
    emit = budget or max((r.held / w for r, w in zip(filled, weights)), default=0)
    dealt = [(r.source, w, w * emit / r.held) for r, w in zip(filled, weights)]
    # A source without any token has no share to weigh: it is read once.
    dealt += [(r.source, 0.0, 1.0) for r in sources if not r.held]
    spark = docs.sparkSession
    kind = docs.schema[source_col].dataType.simpleString()
    plan = _block_passes(totals, spark.createDataFrame(
        dealt, f"source {kind}, weight double, repeats double"), seed)
    if len(sources) * blocks <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    return (rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))
                                 & (F.col("r.block") == F.col("p.block")))
            .select("row", "r.source", "tokens", "weight", F.explode("passes").alias("read"))
            .select("row", "source", "tokens", "weight", "read.pass", "read.position"))


def _block_passes(totals: DataFrame, dealt: DataFrame, seed: int) -> DataFrame:
    """For each block, the passes that read it and its place in the source's budget."""
    passes = (totals.alias("t").join(F.broadcast(dealt).alias("d"),
                                     F.col("t.source").eqNullSafe(F.col("d.source")))
              .select("t.source", "block", "held", "weight", "repeats",
                      F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeats") - 1e-9).cast("int") - 1))
                      .alias("pass")))
    order = Window.partitionBy("source", "pass").orderBy(
        F.xxhash64(F.lit(seed), F.col("pass"), F.col("block")), "block")
    whole = Window.partitionBy("source", "pass")
    before = F.sum("held").over(order) - F.col("held")
    return (passes.withColumn("size", F.greatest(F.sum("held").over(whole), F.lit(1)))
            .withColumn("at", F.col("pass") + before / F.col("size"))
            .where((F.col("pass") + 1 <= F.col("repeats") + 1e-9)  # a whole pass leaves nothing out
                   | (F.col("at") + F.col("held") / F.col("size") / 2 <= F.col("repeats")))
            .groupBy("source", "block", "weight")
            .agg(F.collect_list(F.struct("pass", (F.col("at") / F.col("repeats"))
                                         .alias("position"))).alias("passes")))
