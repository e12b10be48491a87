import numpy as np
import pytest
from pyspark.sql import functions as F

from classpulse.operators.model import CELL, fit_poisson, model_strata

STRATA = ("month string, room_key string, hour_group string, weekday_group string, "
          "sessions bigint, head_count_total double")


def strata_df(spark, rows):
    return spark.createDataFrame(rows, STRATA)


def expected_map(model, strata, keys=("month", "room_key")):
    return {tuple(r[k] for k in keys): r["expected"] for r in model.expected(strata).collect()}


def test_two_by_two_example(spark):
    st = strata_df(spark, [("1", "A", "h", "w", 1, 10.0), ("2", "A", "h", "w", 1, 20.0),
                           ("1", "B", "h", "w", 1, 30.0), ("2", "B", "h", "w", 1, 40.0)])
    got = expected_map(fit_poisson(st), st)
    want = {("1", "A"): 12.0, ("2", "A"): 18.0, ("1", "B"): 28.0, ("2", "B"): 42.0}
    assert got == pytest.approx(want, rel=1e-9)


def test_all_zero_cell_gets_zero(spark):
    st = strata_df(spark, [("1", "A", "h", "w", 1, 10.0), ("2", "A", "h", "w", 2, 20.0),
                           ("1", "Z", "h", "w", 3, 0.0), ("2", "Z", "h", "w", 1, 0.0)])
    got = expected_map(fit_poisson(st), st)
    assert got[("1", "Z")] == 0.0 and got[("2", "Z")] == 0.0
    assert got[("1", "A")] == pytest.approx(10.0) and got[("2", "A")] == pytest.approx(10.0)


def newton_poisson(design, n, y, iters=200):
    """Maximum-likelihood Poisson fit with log link and log(n) offset, by Newton steps."""
    beta = np.zeros(design.shape[1])
    beta[0] = np.log(y.sum() / n.sum())
    for _ in range(iters):
        mu = n * np.exp(design @ beta)
        step = np.linalg.solve(design.T @ (mu[:, None] * design), design.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-13:
            break
    return np.exp(design @ beta)


def dummies(values):
    levels = sorted(set(values))
    return np.array([[1.0 if v == lv else 0.0 for lv in levels[1:]] for v in values])


def random_strata(seed, groups=False):
    rng = np.random.default_rng(seed)
    rows = []
    for month in ["202610", "202611", "202612"]:
        for room in ["1_A", "1_B", "2_A"]:
            for hour in ["Morning", "Night"]:
                for group in (["Group0", "Group1", "Group2"] if groups else [None]):
                    if rng.random() < 0.15:
                        continue
                    n = int(rng.integers(1, 6))
                    y = float(rng.poisson(8 * n * (1.5 if hour == "Night" else 1.0)))
                    rows.append((month, room, hour, "M-W", group, n, y))
    return rows


def test_agrees_with_newton_fit_two_factors(spark):
    rows = [r[:4] + r[5:] for r in random_strata(1)]
    st = strata_df(spark, rows)
    got = expected_map(fit_poisson(st), st, ("month", "room_key", "hour_group"))
    cells = [r[1] + r[2] for r in rows]
    design = np.hstack([np.ones((len(rows), 1)), dummies([r[0] for r in rows]), dummies(cells)])
    want = newton_poisson(design, np.array([r[4] for r in rows], float),
                          np.array([r[5] for r in rows], float))
    for r, w in zip(rows, want):
        assert got[(r[0], r[1], r[2])] == pytest.approx(w, rel=1e-7)


def test_agrees_with_newton_fit_three_factors(spark):
    rows = random_strata(2, groups=True)
    st = spark.createDataFrame(rows, "month string, room_key string, hour_group string, "
                               "weekday_group string, adjustment_group string, "
                               "sessions bigint, head_count_total double")
    model = fit_poisson(st, ["month", "adjustment_group"], CELL)
    got = {(r["month"], r["room_key"], r["hour_group"], r["adjustment_group"]): r["expected"]
           for r in model.expected(st).collect()}
    design = np.hstack([np.ones((len(rows), 1)), dummies([r[0] for r in rows]),
                        dummies([r[1] + r[2] for r in rows]), dummies([r[4] for r in rows])])
    want = newton_poisson(design, np.array([r[5] for r in rows], float),
                          np.array([r[6] for r in rows], float))
    for r, w in zip(rows, want):
        assert got[(r[0], r[1], r[2], r[4])] == pytest.approx(w, rel=1e-7)
    assert model.passes <= 8


def test_margins_match_on_session_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, ["202611", "202612"][i % 2], f"1_R{i % 3}", ["Noon", "Evening"][i % 5 % 2],
             "Friday", float(rng.poisson(10))) for i in range(300)]
    sessions = spark.createDataFrame(rows, "session_id bigint, month string, room_key string, "
                                     "hour_group string, weekday_group string, head_count double")
    strata = model_strata(sessions)
    scored = fit_poisson(strata).expected(strata)
    for key in (["month"], CELL):
        totals = scored.groupBy(*key).agg(F.sum("head_count_total").alias("y"),
                                          F.sum(F.col("sessions") * F.col("expected")).alias("e"))
        for r in totals.collect():
            assert r["e"] == pytest.approx(r["y"], rel=1e-9)


def test_fit_ends_when_rounding_noise_stops_the_gap(spark):
    strata = strata_df(spark, [r[:4] + r[5:] for r in random_strata(6)])
    model = fit_poisson(strata, tolerance=-1.0)  # a gap that can never be reached
    exact = fit_poisson(strata)
    key = ("month", "room_key", "hour_group")
    wanted = expected_map(exact, strata, key)
    for name, value in expected_map(model, strata, key).items():
        assert value == pytest.approx(wanted[name], rel=1e-8)


def test_replicates_fit_independently(spark):
    base = [r[:4] + r[5:] for r in random_strata(4)]
    rows = [(rep, *r[:4], r[4] * (rep + 1), r[5] * (1 + rep % 2)) for rep in range(3) for r in base]
    st = spark.createDataFrame(rows, "replicate int, " + STRATA)
    start = fit_poisson(strata_df(spark, base))
    model = fit_poisson(st, start=start)
    got = {(r["replicate"], r["month"], r["room_key"], r["hour_group"]): r["expected"]
           for r in model.expected(st).collect()}
    for rep in range(3):
        one = strata_df(spark, [r[1:] for r in rows if r[0] == rep])
        alone = expected_map(fit_poisson(one), one, ("month", "room_key", "hour_group"))
        for key, value in alone.items():
            assert got[(rep, *key)] == pytest.approx(value, rel=1e-8)
