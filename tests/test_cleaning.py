import time
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from classpulse.config import RunWindow
from classpulse.operators import cleaning, versions
from classpulse.operators.versions import late_versions
from tests.helpers import session_rows

WINDOW = RunWindow(date(2027, 1, 10), 14)


def ids(df):
    return sorted(r["session_id"] for r in df.select("session_id").collect())


def rules(spark, rows):
    return spark.createDataFrame(rows, "rule_id bigint, category string, key string")


def holidays(spark, days):
    return spark.createDataFrame([(d, "Holiday", False) for d in days],
                                 "holiday_date date, holiday_name string, observed boolean")


def test_window_bounds_are_strict(spark):
    rows = session_rows(spark, [
        {"session_id": 1, "start_time": WINDOW.start, "end_time": datetime(2026, 10, 5, 1)},
        {"session_id": 2, "start_time": datetime(2027, 1, 10, 9), "end_time": WINDOW.end},
        {"session_id": 3, "start_time": datetime(2027, 1, 10, 9),
         "end_time": datetime(2027, 1, 10, 10)},
        {"session_id": 4, "start_time": None},
        {"session_id": 5, "end_time": None, "start_time": datetime(2027, 1, 10, 9)},
    ])
    assert ids(cleaning.trailing_window(rows, WINDOW)) == [3]
    assert WINDOW.start == datetime(2026, 10, 4, 23, 59, 59)
    assert WINDOW.week_key == "202701"


def test_live_sessions_null_flags_pass(spark):
    rows = session_rows(spark, [
        {"session_id": 1, "canceled": True}, {"session_id": 2, "canceled": False},
        {"session_id": 3, "canceled": None}, {"session_id": 4, "deleted": True},
        {"session_id": 5, "deleted": None}, {"session_id": 6, "sub_for": ""},
        {"session_id": 7, "sub_for": "Coach B"},
    ])
    assert ids(cleaning.live_sessions(rows)) == [2, 3, 5]


def test_closed_day_zeros(spark):
    rows = session_rows(spark, [
        {"session_id": 1, "start_time": datetime(2026, 12, 5, 9), "head_count": 0.0},
        {"session_id": 2, "start_time": datetime(2026, 11, 26, 9), "head_count": 0.0},
        {"session_id": 3, "start_time": datetime(2026, 12, 1, 9), "head_count": 0.0},
        {"session_id": 4, "start_time": datetime(2026, 12, 5, 9), "head_count": 3.0},
    ])
    flagged = cleaning.with_business_day(rows, holidays(spark, [date(2026, 11, 26)]))
    zeros = flagged.where(cleaning.closed_day_zeros(flagged))
    assert ids(zeros) == [1, 2]
    days = {r["session_id"]: r["business_day"] for r in flagged.collect()}
    assert days == {1: False, 2: False, 3: True, 4: False}


def test_keyword_rules_regex_case_and_nulls(spark, caplog):
    rows = session_rows(spark, [
        {"session_id": 1, "class_name": "Hot Yoga"},
        {"session_id": 2, "class_name": "Hot Yoga", "instructor": None},
        {"session_id": 3, "class_name": None, "instructor": None},
        {"session_id": 4, "class_name": "Power Yogalates", "description": None,
         "instructor": "Bo Example"},
    ])
    ruleset = cleaning.active_cleaning_rules(rules(spark, [
        (10, "classname", "^hot"), (11, "classname", "Yoga"), (12, "ClassName", "yoga"),
        (13, "instructor", "^ana"), (14, "location", "x"), (15, "description", None),
        (16, "classname", "yoga$")]))
    assert sorted(r["rule_id"] for r in ruleset.collect()) == [10, 11, 13, 16]
    pairs = sorted(tuple(r) for r in cleaning.keyword_matches(rows, ruleset).collect())
    assert pairs == [(1, 10), (1, 13), (1, 16), (2, 10), (2, 16)]
    assert ids(cleaning.drop_keyword_matches(rows, ruleset)) == [3, 4]
    assert "ignored" in caplog.text


def test_unicode_lower_case_matching(spark):
    rows = session_rows(spark, [{"session_id": 1, "classroom": "Studio Ω"},
                                {"session_id": 2, "classroom": "ÉNERGIE BOX"}])
    ruleset = cleaning.active_cleaning_rules(rules(spark, [(1, "classroom", "ω"),
                                                           (2, "classroom", "^énergie")]))
    assert sorted(tuple(r) for r in cleaning.keyword_matches(rows, ruleset).collect()) == [
        (1, 1), (2, 2)]


def test_catalog_exclusion_is_exact(spark):
    catalog = spark.createDataFrame([("Spin", False), ("Spin", True), ("Flow", None),
                                     ("Core", True)], "class_name string, cal_performance boolean")
    excluded = cleaning.excluded_classes(catalog)
    assert [r[0] for r in excluded.collect()] == ["Spin"]
    rows = session_rows(spark, [{"session_id": 1, "class_name": "Spin"},
                                {"session_id": 2, "class_name": "spin"},
                                {"session_id": 3, "class_name": None}])
    assert ids(cleaning.exclude_classes(rows, excluded)) == [1]


def test_current_sessions_take_highest_version(spark):
    rows = session_rows(spark, [
        {"session_id": 1, "version": 1, "head_count": None},
        {"session_id": 1, "version": 3, "head_count": None, "canceled": True},
        {"session_id": 1, "version": 2, "head_count": 9.0},
        {"session_id": 2, "version": 2}, {"session_id": 2, "version": 2},
    ])
    cur = {r["session_id"]: r for r in versions.current_sessions(rows.repartition(3)).collect()}
    assert cur[1]["version"] == 3 and cur[1]["head_count"] is None and cur[1]["canceled"]
    assert len(cur) == 2


def test_clean_sessions_pipeline(spark):
    day = datetime(2026, 12, 1, 9)
    rows = session_rows(spark, [
        {"session_id": 1, "start_time": day, "end_time": day.replace(hour=10)},
        {"session_id": 2, "start_time": datetime(2026, 12, 5, 9),
         "end_time": datetime(2026, 12, 5, 10), "head_count": 0.0, "weekday": "Saturday"},
        {"session_id": 3, "start_time": day, "end_time": day.replace(hour=10),
         "class_name": "Spin"},
        {"session_id": 4, "start_time": day, "end_time": day.replace(hour=10),
         "head_count": None},
        {"session_id": 5, "start_time": day, "end_time": day.replace(hour=10),
         "description": "Private booking"},
        {"session_id": 6, "start_time": day, "end_time": day.replace(hour=10),
         "head_count": -1.0},
    ])
    catalog = spark.createDataFrame([("Spin", False)], "class_name string, cal_performance boolean")
    clean = cleaning.clean_sessions(rows, catalog, rules(spark, [(1, "description", "private")]),
                                    holidays(spark, []), WINDOW)
    assert ids(clean) == [1, 6]
    row = clean.where(F.col("session_id") == 1).first()
    assert (row["month"], row["week"], row["slot"], row["hour_group"], row["weekday_group"],
            row["room_key"], row["business_day"]) == (
        "202612", "202649", "Weekday Morning", "Morning", "M-W", "7_Studio A", True)


def test_thousands_of_keyword_rules(spark):
    rules = spark.createDataFrame([(i, "classname", f"no such class {i}") for i in range(2999)]
                                  + [(2999, "classname", "yoga")],
                                  "rule_id bigint, category string, key string")
    rows = session_rows(spark, [{"session_id": 1}, {"session_id": 2, "class_name": "Spin"}])
    kept = cleaning.drop_keyword_matches(rows, cleaning.active_cleaning_rules(rules))
    assert [r["session_id"] for r in kept.collect()] == [2]


def test_wall_clock_ignores_time_zones(spark, monkeypatch):
    window = RunWindow.parse("20270110", 14)
    rows = session_rows(spark, [
        {"session_id": 1, "start_time": window.start + timedelta(seconds=1),
         "end_time": window.start + timedelta(hours=1)},
        {"session_id": 2, "start_time": window.start, "end_time": window.start + timedelta(hours=1)}])
    late = session_rows(spark, [  # a week that crosses the end of daylight saving in New York
        {"session_id": 1, "end_time": datetime(2026, 10, 30, 9), "updated_at": datetime(2026, 11, 6, 9)},
        {"session_id": 2, "end_time": datetime(2026, 10, 30, 9),
         "updated_at": datetime(2026, 11, 6, 9, 0, 1)}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        for session_zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            assert [r["session_id"] for r in cleaning.trailing_window(rows, window).collect()] == [1]
            assert [tuple(r) for r in late_versions(late).collect()] == [(2, 2, 7)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        monkeypatch.undo()
        time.tzset()
