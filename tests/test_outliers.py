from fractions import Fraction

from classpulse.operators import outliers


def frequency(spark, counts):
    total = sum(counts.values())
    rows = [(k, n, n / total, total) for k, n in counts.items()]
    return spark.createDataFrame(rows, "class_key string, sessions bigint, share double, _total bigint")


def test_tail_includes_the_class_that_crosses(spark):
    tail = outliers.long_tail_classes(frequency(spark, {"a": 90, "b": 6, "c": 3, "d": 1}))
    assert sorted(r["class_key"] for r in tail.collect()) == ["b", "c", "d"]


def test_tail_ties_break_by_name(spark):
    tail = outliers.long_tail_classes(frequency(spark, {"b": 50, "a": 50}), Fraction(1, 2))
    assert [r["class_key"] for r in tail.collect()] == ["b"]


def clean_rows(spark, rows):
    return spark.createDataFrame(
        rows, "session_id bigint, class_name string, head_count double, classroom string, "
              "class_type string, instructor string, slot string")


def test_quantile_bands_interpolate(spark):
    rows = clean_rows(spark, [(i, "A", float(v), "R", "T", "I", "S")
                              for i, v in enumerate([1, 2, 4, 10])])
    bands = {r["dimension"]: (r["hc_lower"], r["hc_upper"])
             for r in outliers.quantile_bands(rows).collect()}
    assert set(bands) == {"classroom", "class_type", "instructor", "slot"}
    lo, hi = bands["classroom"]
    assert abs(lo - 1.3) < 1e-12 and abs(hi - 8.2) < 1e-12


def test_vote_needs_three_dimensions(spark):
    cands = spark.createDataFrame(
        [("classroom", "Two"), ("slot", "Two"),
         ("classroom", "Three"), ("slot", "Three"), ("instructor", "Three"),
         ("classroom", "Four"), ("slot", "Four"), ("instructor", "Four"), ("class_type", "Four")],
        "dimension string, class_name string")
    got = sorted(tuple(r) for r in outliers.outlier_vote(cands).collect())
    assert got == [("Four", 4), ("Three", 3)]


def test_rare_extreme_class_is_voted_out(spark):
    rows = []
    for i in range(200):
        rows.append((i, "Common", float(10 + i % 5), f"R{i % 2}", "T", f"I{i % 3}", "S"))
    rows.append((500, "Rare Big", 80.0, "R0", "T", "I0", "S"))
    rows.append((501, "Rare Mid", 12.0, "R1", "T", "I1", "S"))
    voted = outliers.voted_out_classes(clean_rows(spark, rows))
    assert [r["class_name"] for r in voted.collect()] == ["Rare Big"]
    kept = outliers.prune_rare_outliers(clean_rows(spark, rows), voted)
    assert kept.count() == 201


def test_running_totals_across_ranges(spark):
    from pyspark.sql import functions as F
    rows = [(f"k{i:03d}", int(n)) for i, n in enumerate([5, 3, 3, 9, 1, 7, 3, 2, 8, 4] * 7)]
    df = spark.createDataFrame(rows, "class_key string, sessions bigint")
    order = [F.col("sessions").desc(), F.col("class_key").asc()]
    got = {r["class_key"]: r["running"] for r in
           outliers.running_totals(df, "sessions", order, rows_per_task=9).collect()}
    acc, want = 0, {}
    for key, n in sorted(rows, key=lambda r: (-r[1], r[0])):
        acc += n
        want[key] = acc
    assert got == want
