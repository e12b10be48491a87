import numpy as np
import pytest

from classpulse.operators.resamples import draw_complete
from classpulse.plans import modelling
from classpulse.plans.scoring import TIME_FACTORS, ScoringRun


def drawn(spark, rows, **options):
    """Draws of made-up (room, hour) sessions, one row per session in order of id."""
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)],
                                  "session_id long, room_key string, hour string")
    found = sorted(draw_complete(table, ["hour"], **options).collect())
    assert [r["session_id"] for r in found] == list(range(len(rows)))
    return np.array([r["draws"] for r in found])


def whole(times, rows):
    """Which columns hold a draw of every room and every hour."""
    groups = [[k for k, row in enumerate(rows) if row[f] == value]
              for f in (0, 1) for value in {row[f] for row in rows}]
    return np.all([times[g].sum(axis=0) > 0 for g in groups], axis=0)


def test_distribution_equals_redrawing_the_whole_sample(spark):
    rows = [("a", "early"), ("a", "late"), ("b", "early"), ("c", "early"), ("c", "early"),
            ("c", "noon"), ("c", "early")]
    times = drawn(spark, rows, replicates=4000)
    assert (times.sum(axis=0) == len(rows)).all() and whole(times, rows).all()
    rng = np.random.default_rng(1)
    plain = rng.multinomial(len(rows), [1 / len(rows)] * len(rows), size=200_000).T
    plain = plain[:, whole(plain, rows)]
    assert np.abs(times.mean(axis=1) - plain.mean(axis=1)).max() < 0.06
    assert np.abs(np.cov(times) - np.cov(plain)).max() < 0.08


def test_small_rooms_beside_large_ones(spark):
    rows = [("large", "early")] * 5000 + [(f"single {k}", "early") for k in range(300)]
    rows += [("large", "night"), ("pair", "night"), ("pair", "early")]
    times = drawn(spark, rows, replicates=40)
    assert (times.sum(axis=0) == len(rows)).all() and whole(times, rows).all()
    assert abs(times[5000:5300].mean() - 1.56) < 0.05
    assert abs((times[:5000] == 0).mean() - np.exp(-times[:5000].mean())) < 0.01


def test_rooms_of_one_session_are_drawn_once(spark):
    times = drawn(spark, [(f"room {k}", "early") for k in range(200)], replicates=3)
    assert (times == 1).all()


def test_empty_table_has_no_draws(spark):
    assert drawn(spark, [], replicates=3).size == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_does_not_matter(spark, parts):
    table = spark.range(900).selectExpr("id session_id", "cast(sqrt(id) as string) room_key",
                                        "cast(id % 3 as string) hour")
    table = table.selectExpr("session_id", "substring_index(room_key, '.', 1) room_key", "hour")
    one = draw_complete(table, ["hour"], replicates=5)
    other = draw_complete(table.repartition(parts), ["hour"], replicates=5)
    assert sorted(one.collect()) == sorted(other.collect())


def test_every_factor_level_of_real_sessions_occurs(spark, small_dir):
    weights = modelling.complete_resamples(spark, small_dir).cache()
    run = ScoringRun(spark, small_dir)
    total = run.modelled.count()
    sums = weights.groupBy("replicate").sum("weight").collect()
    assert len(sums) == 100 and {r[1] for r in sums} == {total}
    rows = weights.join(run.modelled, "session_id")
    for factor in ["room_key", *TIME_FACTORS]:
        levels = run.modelled.select(factor).distinct().count()
        assert rows.select("replicate", factor).distinct().count() == 100 * levels
