from pyspark.sql import functions as F

from classpulse.operators import bootstrap
from classpulse.operators.bootstrap import bootstrap_weights, draw_sessions, replicate_coverage
from classpulse.operators.model import CELL
from classpulse.plans import modelling
from classpulse.plans.scoring import ScoringRun


def sessions(spark, n):
    return spark.range(0, n).select((F.col("id") * 7 + 3).alias("session_id"))


def test_draws_hold_every_session_once_over_many_buckets(spark):
    rows = draw_sessions(sessions(spark, 2500), replicates=4, rows_per_bucket=300).collect()
    assert sorted(r["session_id"] for r in rows) == [k * 7 + 3 for k in range(2500)]
    assert [sum(r["draws"][k] for r in rows) for k in range(4)] == [2500] * 4
    assert bootstrap_weights(sessions(spark, 0)).count() == 0


def test_weights_sum_to_n_and_leave_a_third_out(spark):
    n = 6000
    w = bootstrap_weights(sessions(spark, n), replicates=5, seed=11).cache()
    per_rep = {r["replicate"]: (r["s"], r["drawn"]) for r in
               w.groupBy("replicate").agg(F.sum("weight").alias("s"),
                                          F.count("*").alias("drawn")).collect()}
    assert sorted(per_rep) == [0, 1, 2, 3, 4]
    for total, drawn in per_rep.values():
        assert total == n
        assert abs((n - drawn) / n - 0.368) < 0.02
    assert w.where(F.col("weight") < 1).count() == 0
    signatures = {tuple(sorted((r["session_id"], r["weight"]) for r in
                               w.where(F.col("replicate") == k).collect())) for k in range(5)}
    assert len(signatures) == 5


def test_weights_do_not_depend_on_partitioning(spark):
    a = bootstrap_weights(sessions(spark, 1000).repartition(7), replicates=3, seed=5)
    b = bootstrap_weights(sessions(spark, 1000).coalesce(1), replicates=3, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = bootstrap_weights(sessions(spark, 1000), replicates=3, seed=6)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_single_replicate_residuals_balance_in_every_cell(spark, small_dir):
    rows = modelling.single_replicate(spark, small_dir).toPandas()
    assert rows.session_id.is_unique and rows.residual.notna().all()
    weights = modelling.bootstrap_weights(spark, small_dir).where("replicate = 0").toPandas()
    cells = ScoringRun(spark, small_dir).modelled.select("session_id", *CELL).toPandas()
    assert set(rows.session_id) == set(cells.session_id)
    drawn = rows.merge(weights, on="session_id").merge(cells.drop(columns="weekday_group").assign(
        day=cells.weekday_group), on="session_id")
    drawn["off"], drawn["held"] = drawn.weight * drawn.residual, drawn.weight * drawn.head_count
    sums = drawn.groupby(["room_key", "hour_group", "day"])[["off", "held"]].sum()
    assert sums[sums.held > 0].off.abs().max() < 1e-5


def test_replicate_coverage_lists_lost_levels(spark):
    columns = "month string, room_key string, hour_group string, weekday_group string, sessions bigint"
    rows = [("202611", "1_A", "Noon", "Friday", 3), ("202612", "1_B", "Noon", "Friday", 1)]
    strata = spark.createDataFrame(rows, columns)
    drawn = spark.createDataFrame([(0, *rows[0]), (0, *rows[1]), (1, *rows[0])],
                                  "replicate int, " + columns)
    lost = replicate_coverage(strata, drawn, 2, ["month"], CELL).collect()
    assert {r["replicate"] for r in lost} == {1}
    assert len(lost) == 2 and any("202612" in map(str, r) for r in lost)


def test_draws_go_down_a_tree_of_any_depth(spark):
    sessions = spark.range(3000).withColumnRenamed("id", "session_id")
    for fan_out in (3, 4096):
        drawn = bootstrap.draw_sessions(sessions, replicates=5, rows_per_bucket=100, fan_out=fan_out)
        rows = drawn.collect()
        times = [[r["draws"][k] for r in rows] for k in range(5)]
        assert len(rows) == 3000 and [sum(t) for t in times] == [3000] * 5
        assert all(0.34 < t.count(0) / 3000 < 0.40 for t in times)
        again = bootstrap.draw_sessions(sessions.repartition(7), replicates=5, rows_per_bucket=100, fan_out=fan_out)
        assert sorted(rows) == sorted(again.collect())


def test_draws_added_up_as_arrays_equal_a_row_per_replicate(spark):
    rows = [(f"2026{k % 3}", f"7_{k % 5}", float(k % 4), [(k * r) % 3 for r in range(4)]) for k in range(200)]
    drawn = spark.createDataFrame(rows, "month string, room_key string, head_count double, draws array<smallint>")
    keys = ["month", "room_key"]
    wanted = (bootstrap.weighted_rows(drawn).groupBy("replicate", *keys)
              .agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("head_count")).alias("y")))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = bootstrap.replicate_strata(drawn, keys).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == sorted(map(tuple, wanted.collect()))


def test_sums_of_draws_may_exceed_what_a_shuffled_row_holds(spark):
    rows = [("202601", "7_1", 2.0, [100, 0, k % 2]) for k in range(50)]
    drawn = spark.createDataFrame(rows, "month string, room_key string, head_count double, draws array<smallint>")
    got = bootstrap.replicate_strata(drawn.coalesce(1), ["month", "room_key"]).collect()
    assert sorted((r.replicate, r.sessions, r.head_count_total) for r in got) == [(0, 5000, 10000.0), (2, 25, 50.0)]


def test_columns_carried_beside_the_draws_stay_with_their_session(spark):
    rows = sessions(spark, 700).withColumn("room", F.concat(F.lit("room "), "session_id"))
    plain = bootstrap.draw_sessions(rows, replicates=3, rows_per_bucket=100).collect()
    carried = bootstrap.draw_sessions(rows, replicates=3, rows_per_bucket=100, carry=["room"]).collect()
    assert {r.session_id: r.draws for r in carried} == {r.session_id: r.draws for r in plain}
    assert all(r.room == f"room {r.session_id}" for r in carried)
