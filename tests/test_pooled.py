import numpy as np
import pytest

from classpulse.operators import pooled


def sample(seed, groups=6, replicates=7):
    """Rows (group, head count, times, expected counts), some with extreme or equal values."""
    rng = np.random.default_rng(seed)
    rows = []
    for group in range(groups):
        for _ in range(int(rng.integers(1, 40))):
            fits = rng.choice([rng.normal(12, 5, replicates), np.full(replicates, 9.5)])
            head = float(rng.choice([rng.integers(0, 40), 10, 1e9]))
            rows.append((group, -group, head, int(rng.integers(1, 4)), [float(x) for x in fits]))
    return rows


def directly(rows):
    """The same statistics from every single residual."""
    found = {}
    for group in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == group]
        values = np.concatenate([np.repeat(r[2] - np.array([r[4]]), r[3], axis=0) for r in mine])
        means = values.mean(axis=0)
        found[group] = (np.median(values), *np.quantile(means, [0.05, 0.95]),
                        np.ptp(values, axis=0).mean())
    return found


@pytest.mark.parametrize("rows_in_task", [1_000, 12, 0])
def test_statistics_match_every_single_residual(spark, rows_in_task):
    rows = sample(3)
    df = spark.createDataFrame(rows, "a long, b long, head_count double, _k long, "
                                     "_fits array<double>").repartition(5)
    got = {r["a"]: r for r in pooled.pooled_statistics(df, ["a", "b"], rows_in_task).collect()}
    wanted = directly(rows)
    assert set(got) == set(wanted)
    for group, values in wanted.items():
        assert [got[group][c] for c in pooled.STATISTICS] == pytest.approx(values, rel=1e-9)
        assert got[group]["mar"] == values[0]
    spread = pooled.pooled_statistics(df, ["a", "b"], rows_in_task, median=False).collect()
    assert "mar" not in spread[0]
    assert all(r["mar_range"] == pytest.approx(wanted[r["a"]][3]) for r in spread)


def test_groups_may_run_over_several_batches(spark):
    rows = sample(4, groups=5)
    df = spark.createDataFrame(rows, "a long, b long, head_count double, _k long, "
                                     "_fits array<double>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r["a"]: r["mar"] for r in pooled.pooled_statistics(df, ["a", "b"]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {group: values[0] for group, values in directly(rows).items()}


def test_ordered_numbers_keep_the_order_of_floats():
    values = np.array([-np.inf, -1e300, -2.5, -5e-324, 0.0, 5e-324, 1.0, np.nextafter(1, 2), np.inf])
    numbers = pooled.ordered(values)
    assert (np.diff(numbers) > 0).all()
    assert numbers[7] - numbers[6] == 1
    assert (pooled.from_ordered(numbers) == values).all()


def test_cuts_reach_every_whole_number():
    assert pooled.cuts_between(-2, 3).tolist() == [-2, -1, 0, 1, 2, 3]
    wide = pooled.cuts_between(-2**62, 2**62)
    assert len(wide) == pooled.CUTS and wide[-1] == 2**62 and (np.diff(wide) > 0).all()


def test_no_rows_give_no_groups(spark):
    df = spark.createDataFrame([], "a long, head_count double, _k long, _fits array<double>")
    assert pooled.pooled_statistics(df, ["a"]).count() == 0


@pytest.mark.parametrize("rows_in_task", [1_000, 60, 0])
def test_packs_give_the_statistics_of_their_groups(spark, rows_in_task):
    rng = np.random.default_rng(5)
    fits = [[float(x) for x in rng.normal(12, 5, 7)] for _ in range(9)]
    rows = [(int(pack), int(pack * 10 + rng.integers(3)), int(rng.integers(9)), float(rng.integers(30)),
             int(rng.integers(1, 4))) for pack in rng.integers(0, 6, 400)]
    df = spark.createDataFrame(rows, "_pack long, a long, stratum int, head_count double, _k long")
    shared = spark.createDataFrame(list(enumerate(fits)), "stratum int, _fits array<double>")
    got = pooled.shared_statistics(df, shared, ["stratum"], ["a"], rows_in_task).collect()
    wanted = directly([(a, 0, head, times, fits[stratum]) for _, a, stratum, head, times in rows])
    assert len(got) == len(wanted)
    for r in got:
        assert [r[c] for c in pooled.STATISTICS] == pytest.approx(wanted[r["a"]], rel=1e-9)
