"""The attendance model: a Poisson regression with log link fitted on strata.

The model is ``month + room + hour group:weekday group + hour group:weekday group:room``,
all categorical. The last term spans the room and slot terms, so with
``cell = (room_key, hour_group, weekday_group)`` a session's expected head count is
``m[month] * c[cell]`` (times ``g[group]`` once the bias group is added). The
likelihood depends on the data only through the session count ``n`` and head-count
total ``y`` of each stratum, and the maximum-likelihood fit is the one whose
expected totals match the observed totals of every level of every factor.

For given month (and group) effects the best cell effects are known: a cell's head count
divided by its weighted sessions. What is left to search is the few effects of the small
factors, and that search takes Newton steps. The strata are collapsed once into one
checkpointed row per ``(replicate, cell)`` with the cell's head count and an array of its
session counts per combination of small-factor levels. A pass works out every cell's
expected shares within its own row and adds up, per replicate, one vector and one small
matrix over those combinations; the driver solves for the step. Many replicates are fitted
in the same passes, and a fit takes a handful of them.

Levels whose head-count total is 0 or less get expected 0 and are left out of the
other sums. In a bootstrap replicate a level that drew no sessions keeps the
effect it started from, the full-sample fit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.session import stored

CELL = ["room_key", "hour_group", "weekday_group"]
REPLICATE = "replicate"


class FitDidNotConverge(RuntimeError):
    pass


def model_strata(modelled: DataFrame, factors: Sequence[str] = ("month",),
                 cell: Sequence[str] = CELL, weight: str | None = None,
                 by_replicate: bool = False) -> DataFrame:
    """Session count and head-count total per stratum (``factors`` x ``cell``).

    With ``weight`` (a bootstrap weight column) both are weighted sums.
    """
    keys = ([REPLICATE] if by_replicate else []) + list(factors) + list(cell)
    if weight is None:
        n, y = F.count(F.lit(1)), F.sum("head_count")
    else:
        n, y = F.sum(weight), F.sum(F.col(weight) * F.col("head_count"))
    return modelled.groupBy(*keys).agg(n.cast("bigint").alias("sessions"),
                                       y.cast("double").alias("head_count_total"))


@dataclass
class FittedModel:
    """Effects of a fitted model.

    ``small`` maps each small factor (month, group) to ``{(replicate, level): effect}``;
    ``cells`` holds ``(replicate, *cell, cell_effect)``. Expected counts are products
    of effects and do not depend on how the effects are scaled. ``passes`` counts how often
    the fit read the strata.
    """

    small: dict[str, dict[tuple[int, str], float]]
    cells: DataFrame
    cell: list[str]
    passes: int

    def small_frame(self, spark: SparkSession, factor: str) -> DataFrame:
        rows = [(int(r), level, float(v)) for (r, level), v in self.small[factor].items()]
        schema = T.StructType([T.StructField(REPLICATE, T.IntegerType()),
                               T.StructField(factor, T.StringType()),
                               T.StructField(f"_{factor}_effect", T.DoubleType())])
        return F.broadcast(spark.createDataFrame(rows, schema))

    def expected(self, strata: DataFrame, fallback: "FittedModel | None" = None,
                 unknown: float | None = 0.0) -> DataFrame:
        """Add ``expected`` (for one session) to rows carrying the factor columns.

        Rows without a ``replicate`` column use replicate 0. With ``fallback``, a cell
        or level missing from this model takes the fallback's effect (replicate 0).
        Rows whose cell or level has no effect at all get ``unknown``.
        """
        spark = strata.sparkSession
        rows = strata if REPLICATE in strata.columns else strata.withColumn(REPLICATE, F.lit(0))
        cells = self.cells.select(REPLICATE, *self.cell, "cell_effect")
        rows = rows.join(cells, [REPLICATE, *self.cell], "left")
        effect = F.col("cell_effect")
        if fallback is not None:
            base = fallback.cells.where(F.col(REPLICATE) == 0).select(
                *self.cell, F.col("cell_effect").alias("_base_cell"))
            rows = rows.join(base, list(self.cell), "left")
            effect = F.coalesce(effect, F.col("_base_cell"))
        product = effect
        for factor in self.small:
            rows = rows.join(self.small_frame(spark, factor), [REPLICATE, factor], "left")
            value = F.col(f"_{factor}_effect")
            if fallback is not None and factor in fallback.small:
                base = fallback.small_frame(spark, factor).where(F.col(REPLICATE) == 0).select(
                    factor, F.col(f"_{factor}_effect").alias(f"_{factor}_base"))
                rows = rows.join(base, [factor], "left")
                value = F.coalesce(value, F.col(f"_{factor}_base"))
            product = product * value
        drop = [c for c in rows.columns if c.startswith("_") or c == "cell_effect"]
        out = rows.withColumn("expected", F.coalesce(product, F.lit(unknown))).drop(*drop)
        if REPLICATE not in strata.columns:
            out = out.drop(REPLICATE)
        return out


# A Newton step squares a small relative error, so the step from a gap below this one ends at
# the accuracy of floating-point sums.
LAST_STEP_GAP = 1e-8


def _cell_moments(effects: dict[int, np.ndarray], width: int):
    """A function that adds up, per replicate, what a Newton step needs from its cells.

    With ``p`` a cell's expected shares of the combinations and ``y`` its head count, these
    are ``y log(weighted sessions)``, ``y p`` and ``y p p'``, one row per number.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            replicate = batch["replicate"].to_numpy()
            y = batch["_yc"].to_numpy(zero_copy_only=False)
            counts = batch["_counts"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            order = np.argsort(replicate, kind="stable")
            starts = np.flatnonzero(np.diff(replicate[order], prepend=-1))
            for rows in np.split(order, starts[1:]) if len(order) else []:
                number = int(replicate[rows[0]])
                weighted = counts[rows] * effects[number]
                total = np.maximum(weighted.sum(axis=1), np.finfo(float).tiny)
                shares = weighted / total[:, None]
                scaled = shares * y[rows, None]
                part = np.concatenate([[y[rows] @ np.log(total)], scaled.sum(axis=0),
                                       (shares.T @ scaled).ravel()])
                sums[number] = sums.get(number, 0.0) + part
        for number, part in sums.items():
            yield pa.record_batch({REPLICATE: pa.array(np.full(len(part), number, np.int32)),
                                   "place": pa.array(np.arange(len(part), dtype=np.int32)),
                                   "part": pa.array(part)})
    return add_up


class _Search:
    """The Newton search of one replicate's small-factor effects, on a log scale."""

    def __init__(self, design: np.ndarray, observed: np.ndarray, start: np.ndarray,
                 active: np.ndarray):
        self.design, self.active = design, active  # combinations x levels; per combination
        self.observed = observed * active
        self.at, self.step, self.best = start, np.zeros_like(start), -math.inf
        self.gap, self.done = math.inf, False

    def effects(self) -> np.ndarray:
        """Per combination; 0 where it has a level without head count."""
        return np.exp(self.design @ self.at) * self.active

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        """Take the next step, or halve the last one if it made the fit worse."""
        width = len(self.observed)
        fitted, second = sums[1:1 + width], sums[1 + width:].reshape(width, width)
        likelihood = self.observed @ (self.design @ self.at) - sums[0]
        wanted = self.design.T @ self.observed
        gradient = wanted - self.design.T @ fitted
        gap = float(np.max(np.abs(gradient) / wanted, initial=0.0))
        worse = likelihood < self.best - 1e-9 * abs(self.best)
        if worse and gap > LAST_STEP_GAP and np.abs(self.step).max() > 1e-6:
            self.step = self.step / 2
            self.at = self.at - self.step
            return
        self.best, self.gap = max(likelihood, self.best), gap
        curvature = self.design.T @ (np.diag(fitted) - second) @ self.design
        # Effects are only known up to a common factor, so the matrix has no plain inverse.
        self.step = np.linalg.lstsq(curvature, gradient, rcond=1e-12)[0]
        self.at = self.at + self.step
        self.done = gap <= max(tolerance, LAST_STEP_GAP)


def fit_poisson(strata: DataFrame, small_factors: Sequence[str] = ("month",),
                cell: Sequence[str] = CELL, start: FittedModel | None = None,
                tolerance: float = LAST_STEP_GAP, max_passes: int = 60) -> FittedModel:
    """Fit ``m[month] * c[cell] (* g[group] ...)`` to strata with Newton steps.

    ``strata`` has the factor columns, ``sessions`` and ``head_count_total``, and
    optionally ``replicate`` (many models are then fitted at once). ``start`` gives
    the starting small-factor effects (its replicate 0), for instance the
    full-sample fit when fitting bootstrap replicates. The last step is taken from a largest
    relative gap between fitted and observed totals of ``tolerance`` or less; raises
    ``FitDidNotConverge`` when ``max_passes`` passes do not get there.
    """
    spark = strata.sparkSession
    small, cell = list(small_factors), list(cell)
    rows = strata if REPLICATE in strata.columns else strata.withColumn(REPLICATE, F.lit(0))
    rows = rows.select(REPLICATE, *small, *cell,
                       F.col("sessions").cast("double").alias("_n"),
                       F.col("head_count_total").cast("double").alias("_y"))

    # Levels whose head-count total is 0 or less are inactive: expected 0.
    totals: dict[str, dict[tuple[int, str], float]] = {f: defaultdict(float) for f in small}
    seen = rows.groupBy(REPLICATE, *small).agg(F.sum("_y").alias("y")).collect()
    for r in seen:
        for f in small:
            totals[f][r[REPLICATE], r[f]] += r["y"] or 0.0
    combinations = sorted({tuple(r[f] for f in small) for r in seen})
    usable = F.lit(True)
    for f in small:
        if inactive := [k for k, y in totals[f].items() if y <= 0]:
            dead = spark.createDataFrame([(int(r), level) for r, level in inactive],
                                         f"{REPLICATE} int, {f} string")
            rows = rows.join(F.broadcast(dead.withColumn(f"_dead_{f}", F.lit(True))),
                             [REPLICATE, f], "left")
            usable = usable & F.col(f"_dead_{f}").isNull()

    width = len(combinations)
    numbers = spark.createDataFrame([(*c, k) for k, c in enumerate(combinations)], ", ".join(
        [*(f"{f} string" for f in small), "_place int"]))
    places = F.array(*[F.lit(k) for k in range(width)]).cast("array<int>")

    def by_place(value: str) -> Column:
        held = F.map_from_entries(F.collect_list(F.when(usable, F.struct("_place", value))))
        return F.transform(places, lambda k: F.coalesce(F.try_element_at(held, k), F.lit(0.0)))

    per_cell = stored(rows.join(F.broadcast(numbers), small).groupBy(REPLICATE, *cell)
                .agg(F.sum("_y").alias("_yall"), F.sum(F.when(usable, F.col("_y"))).alias("_yc"),
                     by_place("_n").alias("_counts"), by_place("_y").alias("_heads"))
                .withColumn("_active", (F.col("_yall") > 0) & (F.coalesce("_yc", F.lit(0.0)) > 0)), "cells")
    active_cells = per_cell.where("_active")

    # Only active cells take part, so the totals to be met are theirs.
    observed = {r[REPLICATE]: np.array(r[1:]) for r in active_cells.groupBy(REPLICATE).agg(
        *[F.sum(F.col("_heads")[k]) for k in range(width)]).collect()}
    levels = [(f, level) for i, f in enumerate(small)
              for level in sorted({c[i] for c in combinations})]
    design = np.array([[float(c[small.index(f)] == level) for f, level in levels]
                       for c in combinations]).reshape(width, len(levels))

    searches: dict[int, _Search] = {}
    used: dict[int, np.ndarray] = {}
    for number, held_by in observed.items():
        begin = np.array([math.log((start.small.get(f, {}).get((0, level), 1.0) if start else 1.0)
                                   or 1.0) for f, level in levels])
        used[number] = design.T @ held_by > 0
        searches[number] = _Search(design[:, used[number]], held_by, begin[used[number]],
                                   design[:, ~used[number]].sum(axis=1) == 0)

    passes = 0
    moments = f"{REPLICATE} int, place int, part double"
    while any(not s.done for s in searches.values()):
        if passes >= max_passes:
            gap = max(s.gap for s in searches.values())
            raise FitDidNotConverge(f"no convergence after {passes} passes (gap {gap:.3g})")
        passes += 1
        now = {number: s.effects() for number, s in searches.items() if not s.done}
        sums = {number: np.zeros(1 + width + width * width) for number in now}
        parts = (active_cells.where(F.col(REPLICATE).isin([int(n) for n in now]))
                 .select(REPLICATE, "_yc", "_counts").mapInArrow(_cell_moments(now, width), moments)
                 .groupBy(REPLICATE, "place").agg(F.sum("part").alias("part")))
        for r in parts.collect():
            sums[r[REPLICATE]][r["place"]] = r["part"]
        for number in now:
            searches[number].advance(sums[number], tolerance)

    effects: dict[str, dict[tuple[int, str], float]] = {
        f: {key: 0.0 for key, y in totals[f].items()} for f in small}
    for number, search in searches.items():
        for (f, level), value in zip(np.array(levels, object)[used[number]], np.exp(search.at)):
            effects[f][(number, level)] = float(value)
    final = spark.createDataFrame([(int(n), s.effects().tolist()) for n, s in searches.items()],
                                  f"{REPLICATE} int, _effects array<double>")
    weighted = F.aggregate(F.zip_with("_counts", "_effects", lambda n, e: n * e), F.lit(0.0),
                           lambda total, x: total + x)
    cells = stored(per_cell.join(F.broadcast(final), REPLICATE, "left")
             .select(REPLICATE, *cell, F.when(F.col("_active"), F.coalesce(
                 F.try_divide("_yc", weighted), F.lit(0.0))).otherwise(0.0).alias("cell_effect")), "cell-effects")
    return FittedModel(effects, cells, cell, passes)
