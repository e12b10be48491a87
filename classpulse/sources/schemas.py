"""Declared schemas of the inputs and of the stored report; nothing is inferred."""

from pyspark.sql import types as T

SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("start_hour", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("classroom", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("class_type", T.StringType()),
    T.StructField("instructor", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("head_count", T.DoubleType()),
    T.StructField("canceled", T.BooleanType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("sub_for", T.StringType()),
])

SESSION_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]

CATALOG_SCHEMA = T.StructType([
    T.StructField("class_name", T.StringType()),
    T.StructField("cal_performance", T.BooleanType()),
])

RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("key", T.StringType()),
])

HOLIDAY_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("observed", T.BooleanType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("week", T.StringType()),
    T.StructField("slot", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("class_type", T.StringType()),
    T.StructField("instructor", T.StringType()),
    T.StructField("median_attendance", T.DoubleType()),
    T.StructField("mar", T.DoubleType()),
    T.StructField("mar_p05", T.DoubleType()),
    T.StructField("mar_p95", T.DoubleType()),
    T.StructField("mar_range", T.DoubleType()),
    T.StructField("num_sessions", T.LongType()),
    T.StructField("total_attendance", T.DoubleType()),
])

# The full-fit report has no bootstrap interval.
FULL_FIT_REPORT_SCHEMA = T.StructType(
    [f for f in REPORT_SCHEMA.fields if f.name not in ("mar_p05", "mar_p95")])
