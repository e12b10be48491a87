"""Model terms of a fitted attendance model: coefficients and Wald p-values.

Terms are treatment-coded against the first month and the cell with the most sessions:
``Intercept`` (log of the base stratum's expected count for one session),
``month[<m>]`` and ``cell[<room>|<hour group>|<weekday group>]``. Standard errors come
from the Poisson information ``X' diag(mu) X`` at the fitted means, inverted without
ever forming it: the cell block is diagonal, so only the month block's Schur
complement (one small matrix per replicate, ``months x months``) is inverted on the
driver, and each cell's variance is a quadratic form of its month totals with that
inverse, evaluated in Spark. P-values are two-sided normal tail areas; coefficients
depend on the coding, predictions do not.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.operators.model import CELL, REPLICATE, FittedModel

# Abramowitz and Stegun, formula 7.1.26 for the error function; error below 1.5e-7.
ERF_SCALE = 0.3275911
ERF_COEFFICIENTS = [0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429]


def erfc(x: Column) -> Column:
    """The complementary error function of a number that is not negative."""
    t = 1 / (1 + ERF_SCALE * x)
    return sum(c * F.pow(t, F.lit(k)) for k, c in enumerate(ERF_COEFFICIENTS, 1)) * F.exp(-x * x)


def two_sided_p(coefficient: Column, se: Column) -> Column:
    return erfc(F.abs(coefficient / se) / F.lit(math.sqrt(2.0)))


def _cell_label() -> Column:
    return F.concat(F.lit("cell["), F.concat_ws("|", *CELL), F.lit("]"))


def effect_summary(model: FittedModel, strata: DataFrame) -> DataFrame:
    """Mean coefficient and mean p-value per term across the replicates of ``model``.

    ``strata`` are the strata it was fitted on (``replicate``, ``month``, cell columns,
    ``sessions``). Terms that cannot be estimated in a replicate (a zero effect) are
    left out of that replicate's means; ``replicates`` counts where each term was.
    A replicate that did not draw the base cell has no intercept; its other cells are
    compared with the base cell's mean effect in the other replicates.
    """
    spark = strata.sparkSession
    months = sorted({lv for (_, lv) in model.small["month"]})
    base_month = months[0]
    cells = model.cells.where(F.col("cell_effect") > 0)
    base = (strata.join(cells.select(REPLICATE, *CELL), [REPLICATE, *CELL], "left_semi")
            .groupBy(*CELL).agg(F.sum("sessions").alias("n")).orderBy(F.desc("n"), *CELL).first())
    is_base = F.lit(True)
    for c in CELL:
        is_base = is_base & (F.col(c) == F.lit(base[c]))

    mu = (model.expected(strata.select(REPLICATE, "month", *CELL, "sessions"))
          .withColumn("_mu", F.col("sessions") * F.col("expected"))
          .where(F.col("_mu") > 0))
    per_cell = (mu.groupBy(REPLICATE, *CELL).pivot("month", months).agg(F.sum("_mu"))
                .na.fill(0.0, months))
    per_cell = per_cell.withColumn("_mu_c", sum(F.col(f"`{m}`") for m in months))
    others = per_cell.where(~is_base)
    size = len(months)
    aggs = [F.sum(F.col("_mu_c")).alias("t"), F.sum(F.when(~is_base, F.col("_mu_c"))).alias("tb")]
    for i, mi in enumerate(months):
        aggs.append(F.sum(F.col(f"`{mi}`")).alias(f"m{i}"))
    inner = others.groupBy(REPLICATE).agg(*[
        F.sum(F.col(f"`{mi}`") * F.col(f"`{mj}`") / F.col("_mu_c")).alias(f"q{i}_{j}")
        for i, mi in enumerate(months) for j, mj in enumerate(months) if j >= i] + [
        F.sum(F.col(f"`{mi}`")).alias(f"r{i}") for i, mi in enumerate(months)])
    totals = per_cell.groupBy(REPLICATE).agg(*aggs).join(inner, REPLICATE, "left").collect()

    inverses, rows = {}, []
    for r in totals:
        rep = r[REPLICATE]
        a = np.zeros((size, size))
        b = np.zeros((size, size))
        a[0, 0], b[0, 0] = r["t"], r["tb"] or 0.0
        for k in range(1, size):
            a[0, k] = a[k, 0] = a[k, k] = r[f"m{k}"] or 0.0
            b[0, k] = b[k, 0] = r[f"r{k}"] or 0.0
            for j in range(k, size):
                b[k, j] = b[j, k] = r[f"q{k}_{j}"] or 0.0
        # Without the base cell the other cells already span the intercept.
        has_base = r["t"] - b[0, 0] > 1e-9 * r["t"]
        keep = [0] if has_base else []
        keep += [k for k in range(1, size) if a[k, k] > 0]
        s = (a - b)[np.ix_(keep, keep)]
        try:
            inv = np.linalg.inv(s)
        except np.linalg.LinAlgError:
            continue
        full = np.full((size, size), np.nan)
        full[np.ix_(keep, keep)] = inv
        inverses[rep] = full
        rows.append((int(rep), *np.nan_to_num(full).flatten().tolist()))
    inv_cols = [f"s{i}_{j}" for i in range(size) for j in range(size)]
    inv_df = F.broadcast(spark.createDataFrame(
        rows, ", ".join([f"{REPLICATE} int"] + [f"{c} double" for c in inv_cols])))

    effects = {(rep, lv): v for (rep, lv), v in model.small["month"].items()}
    base_cells = {r[REPLICATE]: r["cell_effect"] for r in
                  cells.where(is_base).select(REPLICATE, "cell_effect").collect()}
    usual = float(np.mean(list(base_cells.values())))
    small_rows = []
    for rep, inv in inverses.items():
        m0, c0 = effects.get((rep, base_month), 0.0), base_cells.get(rep, 0.0)
        if m0 > 0 and c0 > 0 and inv[0, 0] > 0:
            small_rows.append((rep, "Intercept", math.log(m0 * c0), math.sqrt(inv[0, 0])))
        for k in range(1, size):
            mk = effects.get((rep, months[k]), 0.0)
            if m0 > 0 and mk > 0 and inv[k, k] > 0:
                small_rows.append((rep, f"month[{months[k]}]", math.log(mk / m0),
                                   math.sqrt(inv[k, k])))
    small_df = spark.createDataFrame(small_rows, f"{REPLICATE} int, term string, "
                                                 "coefficient double, se double")

    vec = [F.col("_mu_c")] + [F.col(f"`{m}`") for m in months[1:]]
    quad = None
    for i in range(size):
        for j in range(size):
            term = vec[i] * vec[j] * F.coalesce(F.col(f"s{i}_{j}"), F.lit(0.0))
            quad = term if quad is None else quad + term
    base_effect = spark.createDataFrame([(int(k), base_cells.get(k, usual)) for k in inverses],
                                        f"{REPLICATE} int, _c0 double")
    cell_terms = (others.join(inv_df, REPLICATE)
                  .join(cells.select(REPLICATE, *CELL, "cell_effect"), [REPLICATE, *CELL])
                  .join(F.broadcast(base_effect), REPLICATE)
                  .select(REPLICATE, _cell_label().alias("term"),
                          F.log(F.col("cell_effect") / F.col("_c0")).alias("coefficient"),
                          F.sqrt(F.lit(1.0) / F.col("_mu_c")
                                 + quad / (F.col("_mu_c") * F.col("_mu_c"))).alias("se")))
    terms = small_df.unionByName(cell_terms).where(F.col("se") > 0)
    return (terms.withColumn("p_value", two_sided_p(F.col("coefficient"), F.col("se")))
            .groupBy("term").agg(F.avg("coefficient").alias("mean_coefficient"),
                                 F.avg("p_value").alias("mean_p_value"),
                                 F.count(F.lit(1)).alias("replicates")))
