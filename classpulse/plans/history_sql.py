"""Reference SQL (DuckDB dialect) for the whole-history attendance jobs."""

from classpulse.plans.cleaning_sql import LIVE_CTE
from classpulse.plans.modelling_sql import full_fit_ctes
from classpulse.plans.sessions_sql import (CURRENT_SESSIONS_CTE, HOUR_GROUP, ROOM_KEY, SLOT,
                                           WEEK_KEY, WEEK_MONTH_EXPR, WEEKDAY_GROUP)

COUNTED_CTE = f"""
{CURRENT_SESSIONS_CTE}, {LIVE_CTE},
counted AS (
  SELECT *, {WEEK_KEY} AS week, {SLOT} AS slot FROM live
  WHERE head_count IS NOT NULL AND start_time IS NOT NULL)
"""

MEDIAN_ATTENDANCE_SQL = f"""
WITH {COUNTED_CTE}
SELECT branch_id, week, class_name, median(head_count) AS median_attendance
FROM counted WHERE branch_id IS NOT NULL AND class_name IS NOT NULL
GROUP BY ALL
"""

WEEKLY_ATTENDANCE_TOTALS_SQL = f"""
WITH {COUNTED_CTE}
SELECT branch_id, week, count(*) AS num_sessions, sum(head_count) AS total_attendance
FROM counted WHERE branch_id IS NOT NULL
GROUP BY ALL
"""

ROLLUP_GRAIN = """
SELECT '{kind}' AS type, {select}, median(head_count) AS median_attendance,
       count(*) AS num_sessions, sum(head_count) AS total_attendance
FROM counted WHERE {not_null} GROUP BY {group}
"""

ALL_ROLLUP_KEYS = ["branch_id", "week", "slot", "class_name", "class_type", "instructor"]
ROLLUP_GRAINS = {
    "classDetail": ["branch_id", "week", "slot", "class_name", "class_type", "instructor"],
    "instructor": ["branch_id", "week", "instructor"],
    "class": ["branch_id", "week", "class_name"],
    "week": ["week"],
}


def _grain(kind: str, keys: list[str]) -> str:
    select = ", ".join(k if k in keys else f"NULL AS {k}" for k in ALL_ROLLUP_KEYS)
    return ROLLUP_GRAIN.format(kind=kind, select=select,
                               not_null=" AND ".join(f"{k} IS NOT NULL" for k in keys),
                               group=", ".join(keys))


WEEKLY_ATTENDANCE_ROLLUPS_SQL = f"""
WITH {COUNTED_CTE},
grains AS ({" UNION ALL ".join(_grain(k, v) for k, v in ROLLUP_GRAINS.items())})
SELECT type, CAST(branch_id AS BIGINT) AS branch_id, {WEEK_MONTH_EXPR} AS month, week, slot,
       class_name, class_type, instructor, median_attendance, num_sessions, total_attendance
FROM grains
"""

HISTORY_SCORED_CTES = f"""
{COUNTED_CTE},
complete AS (
  SELECT session_id, branch_id, week, instructor, head_count,
         strftime(start_time, '%Y%m') AS month, {ROOM_KEY} AS room_key,
         {HOUR_GROUP} AS hour_group, {WEEKDAY_GROUP} AS weekday_group
  FROM counted WHERE branch_id IS NOT NULL AND classroom IS NOT NULL),
{full_fit_ctes('complete')}
"""

INSTRUCTOR_WEEKLY_SCORES_SQL = f"""
WITH {HISTORY_SCORED_CTES}
SELECT branch_id, week, instructor, median(residual) AS mar, count(*) AS num_sessions,
       sum(head_count) AS total_attendance
FROM scored WHERE instructor IS NOT NULL GROUP BY ALL
"""
