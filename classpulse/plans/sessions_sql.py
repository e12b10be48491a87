"""Reference SQL (DuckDB dialect) for the session-level jobs.

Each constant states, over views named after the input tables, what the job of the
same name returns; the tests compare the Spark jobs with them.
"""

# Latest version of each session, NaN counts as null.
CURRENT_SESSIONS_CTE = """
current_sessions AS (
  SELECT session_id, version, updated_at, start_time, end_time, start_hour, weekday,
         branch_id, classroom, class_name, class_type, instructor, description,
         head_count, canceled, deleted, sub_for
  FROM (
    SELECT * REPLACE (CASE WHEN isnan(head_count) THEN NULL ELSE head_count END AS head_count),
           row_number() OVER (PARTITION BY session_id ORDER BY version DESC) AS rn
    FROM class_sessions)
  WHERE rn = 1)
"""

WEEK_KEY = ("strftime(start_time, '%Y') || "
            "lpad(CAST(weekofyear(start_time) AS VARCHAR), 2, '0')")

HOUR_GROUP = """CASE WHEN start_hour IN (5, 6, 7) THEN 'Early morning'
  WHEN start_hour IN (8, 9, 10, 11) THEN 'Morning'
  WHEN start_hour = 12 THEN 'Noon'
  WHEN start_hour IN (13, 14, 15, 16) THEN 'Afternoon'
  WHEN start_hour IN (17, 18) THEN 'Evening'
  WHEN start_hour IN (0, 1, 2, 3, 4, 19, 20, 21, 22, 23) THEN 'Night'
  ELSE 'null' END"""

WEEKDAY_GROUP = """CASE WHEN weekday IN ('Monday', 'Tuesday', 'Wednesday') THEN 'M-W'
  WHEN weekday IN ('Thursday', 'Friday', 'Saturday', 'Sunday') THEN weekday
  ELSE 'null' END"""

SLOT = """CASE
  WHEN weekday IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday') THEN
    CASE WHEN start_hour IN (5, 6, 7) THEN 'Weekday Early Morning'
         WHEN start_hour IN (8, 9, 10, 11) THEN 'Weekday Morning'
         WHEN start_hour = 12 THEN 'Weekday Noon'
         WHEN start_hour IN (13, 14, 15, 16) THEN 'Weekday Afternoon'
         WHEN start_hour IN (17, 18) THEN 'Weekday Evening'
         WHEN start_hour IN (0, 1, 2, 3, 4, 19, 20, 21, 22, 23) THEN 'Weekday Night'
         ELSE 'noMatch' END
  WHEN weekday IN ('Saturday', 'Sunday') AND start_hour BETWEEN 0 AND 23 THEN weekday
  ELSE 'noMatch' END"""

ROOM_KEY = "CAST(branch_id AS VARCHAR) || '_' || classroom"

BUSINESS_DAY = ("(isodow(start_time) <= 5 AND CAST(start_time AS DATE) NOT IN "
                "(SELECT holiday_date FROM holiday_calendar))")

LOAD_SESSIONS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(head_count) THEN NULL ELSE head_count END AS head_count)
FROM class_sessions
"""

CURRENT_SESSIONS_SQL = f"WITH {CURRENT_SESSIONS_CTE} SELECT * FROM current_sessions"

DUPLICATE_VERSIONS_SQL = """
SELECT session_id, version, count(*) AS copies FROM class_sessions
GROUP BY session_id, version HAVING count(*) > 1
"""

LATE_VERSIONS_SQL = """
SELECT DISTINCT session_id, version,
       CAST(floor(epoch_us(updated_at - end_time) / 86400000000) AS INTEGER) AS lateness_days
FROM class_sessions
WHERE end_time IS NOT NULL AND epoch_us(updated_at - end_time) > 604800000000
"""

VALIDATE_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (session_id, version) * FROM class_sessions),
p AS (
  SELECT session_id, version, list_filter([
    CASE WHEN start_time IS NULL THEN 'start_missing' END,
    CASE WHEN end_time IS NULL OR start_time IS NULL OR end_time <= start_time
         THEN 'end_invalid' END,
    CASE WHEN start_hour IS NULL OR (start_time IS NOT NULL AND start_hour <> hour(start_time))
         THEN 'hour_mismatch' END,
    CASE WHEN weekday IS NULL OR (start_time IS NOT NULL AND weekday <> dayname(start_time))
         THEN 'weekday_mismatch' END,
    CASE WHEN head_count IS NOT NULL AND NOT isnan(head_count)
              AND (head_count < 0 OR head_count <> floor(head_count)) THEN 'count_invalid' END,
    CASE WHEN branch_id IS NULL THEN 'branch_missing' END,
    CASE WHEN class_name IS NULL OR regexp_matches(class_name, '^\\s*$') THEN 'class_missing' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM v)
SELECT session_id, version, len(problems) = 0 AS valid, problems FROM p
"""

CHANGED_WEEKS_SINCE_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT branch_id, {WEEK_KEY} AS week, count(*) AS sessions
FROM current_sessions
WHERE start_time IS NOT NULL AND updated_at >= TIMESTAMP '2026-12-01 00:00:00'
GROUP BY ALL
"""

CALENDAR_KEYS_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT session_id, strftime(start_time, '%Y%m') AS month, {WEEK_KEY} AS week,
       strftime(start_time, '%Y%m%d') AS day
FROM current_sessions WHERE start_time IS NOT NULL
"""

BUSINESS_DAY_FLAG_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT session_id, {BUSINESS_DAY} AS business_day
FROM current_sessions WHERE start_time IS NOT NULL
"""

HOUR_GROUP_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT session_id, {HOUR_GROUP} AS hour_group FROM current_sessions
"""

WEEKDAY_GROUP_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT session_id, {WEEKDAY_GROUP} AS weekday_group FROM current_sessions
"""

SCHEDULE_SLOT_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT session_id, {SLOT} AS slot FROM current_sessions
"""

# First Monday of the week key's calendar year, plus 7 x (week - 1) days.
WEEK_MONTH_EXPR = """strftime(
  make_date(CAST(substr(week, 1, 4) AS INTEGER), 1, 1)
  + CAST((8 - isodow(make_date(CAST(substr(week, 1, 4) AS INTEGER), 1, 1))) % 7 AS INTEGER)
  + 7 * (CAST(substr(week, 5, 2) AS INTEGER) - 1), '%Y%m')"""

WEEK_MONTH_SQL = f"""
WITH {CURRENT_SESSIONS_CTE},
weeks AS (SELECT DISTINCT {WEEK_KEY} AS week FROM current_sessions WHERE start_time IS NOT NULL)
SELECT week, {WEEK_MONTH_EXPR} AS month FROM weeks
"""

ROOM_KEY_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT session_id, {ROOM_KEY} AS room_key FROM current_sessions
"""

WEEKDAY_LABEL_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT session_id, CASE weekday WHEN 'Monday' THEN '0_Mon' WHEN 'Tuesday' THEN '1_Tue'
  WHEN 'Wednesday' THEN '2_Wed' WHEN 'Thursday' THEN '3_Thu' WHEN 'Friday' THEN '4_Fri'
  WHEN 'Saturday' THEN '5_Sat' WHEN 'Sunday' THEN '6_Sun' END AS weekday_label
FROM current_sessions
"""

# Unicode white space; the engine's own class holds only some of it.
_BLANKS = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

UNIFY_SPELLINGS_SQL = f"""
WITH latest AS (SELECT DISTINCT session_id, version, classroom, class_name, class_type, instructor
                FROM class_sessions QUALIFY version = max(version) OVER (PARTITION BY session_id)),
used AS (SELECT field, spelling, count(*) AS sessions
         FROM (UNPIVOT latest ON classroom, class_name, class_type, instructor INTO NAME field VALUE spelling)
         GROUP BY ALL)
SELECT field, spelling, sessions, first(spelling) OVER (
    PARTITION BY field, trim(regexp_replace(lower(spelling), '{_BLANKS}', ' ', 'g'))
    ORDER BY sessions DESC, spelling) AS standard
FROM used"""
