from datetime import datetime

from pyspark.sql import functions as F

from classpulse.functions import buckets, calendar


def test_hour_groups(spark):
    df = spark.createDataFrame([(4,), (5,), (12,), (19,), (24,), (None,)], "h int")
    got = [r[0] for r in df.select(buckets.hour_group("h")).collect()]
    assert got == ["Night", "Early morning", "Noon", "Night", "null", "null"]


def test_weekday_groups_match_exact_text(spark):
    df = spark.createDataFrame([("Monday",), ("Thursday",), ("monday",), ("Tue",),
                                ("Monday ",), (None,)], "d string")
    got = [r[0] for r in df.select(buckets.weekday_group("d")).collect()]
    assert got == ["M-W", "Thursday", "null", "null", "null", "null"]


def test_schedule_slots(spark):
    df = spark.createDataFrame([(6, "Monday"), (6, "Sunday"), (24, "Sunday"),
                                (23, "Friday"), (None, "Saturday"), (9, "saturday")],
                               "h int, d string")
    got = [r[0] for r in df.select(buckets.schedule_slot("h", "d")).collect()]
    assert got == ["Weekday Early Morning", "Sunday", "noMatch", "Weekday Night",
                   "noMatch", "noMatch"]


def test_weekday_labels_sort_monday_first(spark):
    names = ["Sunday", "Monday", "Wednesday", "Friday", "Tuesday", "Saturday", "Thursday"]
    df = spark.createDataFrame([(n,) for n in names + ["Mon"]], "d string")
    labels = [r[0] for r in df.select(buckets.weekday_label("d")).collect()]
    assert labels[-1] is None
    assert [n for _, n in sorted(zip(labels[:-1], names))] == [
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def test_room_key_keeps_case_and_nulls(spark):
    df = spark.createDataFrame([(1, "Studio A"), (2, "studio a"), (None, "X"), (3, None)],
                               "b bigint, r string")
    got = [r[0] for r in df.select(buckets.room_key("b", "r")).collect()]
    assert got == ["1_Studio A", "2_studio a", None, None]


def test_week_key_uses_calendar_year_and_iso_week(spark):
    stamps = [datetime(2026, 12, 29), datetime(2027, 1, 1), datetime(2027, 1, 4),
              datetime(2019, 12, 30), datetime(2021, 1, 1)]
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp_ntz")
    got = [r[0] for r in df.select(calendar.week_key("t")).collect()]
    assert got == ["202653", "202753", "202701", "201901", "202153"]


def test_week_month_first_monday_rule(spark):
    df = spark.createDataFrame([("202653",), ("202753",), ("202601",), ("201935",)], "w string")
    got = [r[0] for r in df.select(calendar.week_month("w")).collect()]
    assert got == ["202701", "202801", "202601", "201909"]


def test_month_and_day_keys(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 7, 23, 59),)], "t timestamp_ntz")
    row = df.select(calendar.month_key("t"), calendar.day_key("t")).first()
    assert tuple(row) == ("202603", "20260307")


def test_workday(spark):
    df = spark.createDataFrame([(datetime(2027, 1, 8),), (datetime(2027, 1, 9),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(calendar.is_workday("t")).collect()] == [True, False]


def test_nan_head_count_is_null_on_load(spark, tmp_path):
    from classpulse.sources.readers import read_sessions
    from tests.helpers import session_rows
    path = str(tmp_path / "s.parquet")
    session_rows(spark, [{"head_count": float("nan")}, {"session_id": 2}]).write.parquet(path)
    got = sorted(r[0] for r in read_sessions(spark, path).select(
        F.coalesce("head_count", F.lit(-99.0))).collect())
    assert got == [-99.0, 12.0]


def test_parse_us_date(spark):
    df = spark.createDataFrame([("8-5-2019",), ("02-30-2019",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(calendar.parse_us_date("t")).collect()]
    assert got == [datetime(2019, 8, 5), None, None, None]


def test_spread_median_is_exact(spark):
    import numpy as np
    from classpulse.functions.quantiles import spread_median
    rng = np.random.default_rng(3)
    groups = {"even": rng.normal(size=400), "odd": rng.integers(-3, 3, 301) / 1.0,
              "one": np.array([4.5]), "same": np.full(7, 2.0), "far": np.array([1.0, 2.0, 1e9, 3.0])}
    rows = [(g, float(v), 1 + k % 3) for g, values in groups.items() for k, v in enumerate(values)]
    df = spark.createDataFrame([*rows, ("odd", None, 1)], "g string, v double, w int")
    for weight in (None, "w"):
        got = {r["g"]: r["m"] for r in spread_median(df, ["g"], "v", "m", weight, ranges=16).collect()}
        for g in groups:
            want = np.median([v for h, v, w in rows if h == g for _ in range(w if weight else 1)])
            assert abs(got[g] - want) < 1e-12, (g, weight)


def test_ranges_stay_even_beside_an_extreme_value(spark):
    from classpulse.functions.quantiles import spread_median, value_ranges
    df = spark.range(1, 1001).selectExpr("1 AS g", "CASE id WHEN 1000 THEN 1e300 ELSE id END AS _v", "1L AS _k")
    held = [r["count"] for r in value_ranges(df, ["g"], 10).groupBy("_range").count().collect()]
    assert len(held) == 10 and max(held) <= 110
    assert spread_median(df, ["g"], "_v", "m").first()["m"] == 500.5
