import pytest
from pyspark.sql import functions as F

from classpulse.operators import bias, report
from classpulse.operators.model import CELL

MODELLED = ("session_id bigint, branch_id bigint, week string, slot string, class_name string, "
            "class_type string, instructor string, head_count double, month string, "
            "room_key string, hour_group string, weekday_group string")


def modelled(spark, rows):
    return spark.createDataFrame(rows, MODELLED)


def test_interval_median_and_range(spark):
    rows = modelled(spark, [
        (1, 7, "202701", "Sunday", "Flow", "Yoga", "Ana", 10.0, "202701", "7_A", "Noon", "Sunday"),
        (2, 7, "202701", "Sunday", "Flow", "Yoga", "Ana", 10.0, "202701", "7_B", "Noon", "Sunday"),
    ])
    expected = spark.createDataFrame(
        [(0, "202701", "7_A", "Noon", "Sunday", 9.0), (0, "202701", "7_B", "Noon", "Sunday", 7.0),
         (1, "202701", "7_A", "Noon", "Sunday", 8.0), (1, "202701", "7_B", "Noon", "Sunday", 4.0)],
        "replicate int, month string, room_key string, hour_group string, "
        "weekday_group string, expected double")
    out = report.weekly_report(rows, expected, ["month", *CELL], bootstrap=True)
    got = {r["type"]: r for r in out.collect()}
    assert set(got) == {"classDetail", "instructor", "class"}
    for r in got.values():
        assert r["mar"] == pytest.approx(2.5)
        assert (r["mar_p05"], r["mar_p95"]) == pytest.approx((2.1, 3.9))
        assert r["mar_range"] == pytest.approx(3.0)
        assert (r["num_sessions"], r["total_attendance"], r["median_attendance"]) == (2, 20.0, 10.0)
        assert r["branch_name"] == "7" and r["month"] == "202701"


def test_null_keys_drop_from_their_grain_only(spark):
    rows = modelled(spark, [
        (1, 7, "202701", "Sunday", None, "Yoga", "Ana", 4.0, "202701", "7_A", "Noon", "Sunday"),
        (2, 7, "202701", "Sunday", "Flow", "Yoga", None, 6.0, "202701", "7_A", "Noon", "Sunday"),
        (3, 7, "202701", "Sunday", "Flow", "Yoga", "Ana", 9.0, "202701", "7_A", "Noon", "Sunday"),
    ])
    expected = spark.createDataFrame([("202701", "7_A", "Noon", "Sunday", 5.0)],
                                     "month string, room_key string, hour_group string, "
                                     "weekday_group string, expected double")
    out = report.weekly_report(rows, expected, ["month", *CELL], bootstrap=False)
    counts = {(r["type"], r["class_name"], r["instructor"]): r["num_sessions"] for r in out.collect()}
    assert counts == {("classDetail", "Flow", "Ana"): 1, ("instructor", None, "Ana"): 2,
                      ("class", "Flow", None): 2}
    single = out.where((F.col("type") == "classDetail")).first()
    assert single["mar_range"] == 0.0 and single["mar"] == 4.0


def detail_rows(spark, rows):
    return spark.createDataFrame(rows, "type string, class_name string, instructor string, mar double")


def test_bias_thresholds_are_strict(spark):
    rows = []
    for k in range(10):
        rows.append(("classDetail", "Tenth", f"I{k % 2}", 1.0 if k == 0 else -1.0))
        rows.append(("classDetail", "Ninety", f"I{k % 2}", -1.0 if k == 0 else 1.0))
        rows.append(("classDetail", "Never", f"I{k % 2}", -1.0))
        rows.append(("classDetail", "Always", f"I{k % 2}", 2.0))
        rows.append(("classDetail", "Solo", "I0", -1.0))
        rows.append(("classDetail", "Noise", f"I{k % 2}", 1e-12))
    detail = detail_rows(spark, rows)
    got = dict(map(tuple, bias.biased_classes(detail).collect()))
    assert got == {"Never": "low", "Always": "high", "Noise": "low"}


def test_gate_compares_integers(spark):
    def gate(n_classes):
        rows = [("classDetail", f"C{i}", f"I{j}", -1.0) for i in range(n_classes) for j in (0, 1)]
        rows = [r if r[1] != "C0" else (r[0], r[1], r[2], -1.0) for r in rows]
        rows = [(t, c, i, (1.0 if c != "C0" and i == "I0" else m)) for t, c, i, m in rows]
        detail = detail_rows(spark, rows)
        return bias.adjustment_gate(detail, bias.biased_classes(detail)).first()
    ten, eleven = gate(10), gate(11)
    assert (ten["classes"], ten["low"], ten["high"], ten["refit"]) == (10, 1, 0, True)
    assert (eleven["classes"], eleven["low"], eleven["refit"]) == (11, 1, False)


def test_adjustment_groups(spark):
    sessions = spark.createDataFrame([(1, "Low"), (2, "High"), (3, "Other"), (4, None)],
                                     "session_id bigint, class_name string")
    biased = spark.createDataFrame([("Low", "low"), ("High", "high")], "class_name string, bias string")
    got = dict((r["session_id"], r["adjustment_group"]) for r in
               bias.adjustment_groups(sessions, biased).collect())
    assert got == {1: "Group1", 2: "Group2", 3: "Group0", 4: "Group0"}
