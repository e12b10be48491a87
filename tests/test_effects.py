import math

import numpy as np
import pytest

from classpulse.operators.effects import effect_summary
from classpulse.operators.model import fit_poisson

MONTHS = ["202610", "202611", "202612"]
CELLS = [("1_A", "Morning", "M-W"), ("1_B", "Morning", "M-W"), ("2_A", "Night", "Friday"),
         ("2_B", "Noon", "Sunday")]


def dense_fit(rows):
    """Newton fit on the full dummy-coded design with its inverse information."""
    design = np.array([[1.0] + [1.0 if r[1] == m else 0.0 for m in MONTHS[1:]]
                       + [1.0 if r[2:5] == c else 0.0 for c in CELLS[1:]] for r in rows])
    n = np.array([r[5] for r in rows], float)
    y = np.array([r[6] for r in rows], float)
    beta = np.zeros(design.shape[1])
    beta[0] = math.log(y.sum() / n.sum())
    for _ in range(100):
        mu = n * np.exp(design @ beta)
        beta += np.linalg.solve(design.T @ (mu[:, None] * design), design.T @ (y - mu))
    mu = n * np.exp(design @ beta)
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ (mu[:, None] * design))))
    names = (["Intercept"] + [f"month[{m}]" for m in MONTHS[1:]]
             + ["cell[" + "|".join(c) + "]" for c in CELLS[1:]])
    return {nm: (b, math.erfc(abs(b / s) / math.sqrt(2))) for nm, b, s in zip(names, beta, se)}


def test_matches_dense_design(spark):
    rng = np.random.default_rng(0)
    rows = [(rep, m, *c, int(n), float(rng.poisson(6 * n)))
            for rep in range(3) for m in MONTHS for c in CELLS
            for n in [rng.integers(1, 5) + (10 if c == CELLS[0] else 0)]]
    strata = spark.createDataFrame(rows, "replicate int, month string, room_key string, "
                                   "hour_group string, weekday_group string, sessions bigint, "
                                   "head_count_total double")
    got = {r["term"]: r for r in effect_summary(fit_poisson(strata), strata).collect()}
    per_rep = [dense_fit([r for r in rows if r[0] == rep]) for rep in range(3)]
    assert set(got) == set(per_rep[0])
    for term, row in got.items():
        assert row["replicates"] == 3
        assert row["mean_coefficient"] == pytest.approx(np.mean([p[term][0] for p in per_rep]),
                                                        abs=1e-7)
        assert row["mean_p_value"] == pytest.approx(np.mean([p[term][1] for p in per_rep]),
                                                    abs=1e-6)


def test_replicate_without_base_cell_counts_for_other_terms(spark):
    rows = [(rep, m, *c, 30 if c == CELLS[0] else 3, 90.0 + 7 * k + 5 * i)
            for rep in range(3) for k, m in enumerate(MONTHS) for i, c in enumerate(CELLS)
            if rep != 1 or c != CELLS[0]]
    strata = spark.createDataFrame(rows, "replicate int, month string, room_key string, "
                                   "hour_group string, weekday_group string, sessions bigint, "
                                   "head_count_total double")
    got = {r["term"]: r for r in effect_summary(fit_poisson(strata), strata).collect()}
    assert got["Intercept"]["replicates"] == 2
    assert {r["replicates"] for t, r in got.items() if t != "Intercept"} == {3}
    assert all(0 <= r["mean_p_value"] <= 1 for r in got.values())
