"""Reference SQL (DuckDB dialect) for the jobs that predict sessions left out of the fit."""

from classpulse.plans.modelling_sql import SCORED_CTES
from classpulse.plans.sessions_sql import (BUSINESS_DAY, HOUR_GROUP, ROOM_KEY, WEEK_KEY,
                                           WEEKDAY_GROUP)


def predicted_ctes(condition: str) -> str:
    """CTEs ending with ``predicted``: current sessions that meet ``condition`` and all other
    rules of the modelled ones, with ``expected`` (null without a month or cell effect)."""
    return f"""
{SCORED_CTES},
others AS (
  SELECT *, strftime(start_time, '%Y%m') AS month, {WEEK_KEY} AS week,
         {HOUR_GROUP} AS hour_group, {WEEKDAY_GROUP} AS weekday_group, {ROOM_KEY} AS room_key
  FROM current_sessions
  WHERE canceled IS NOT TRUE AND deleted IS NOT TRUE AND {condition}
    AND start_time > TIMESTAMP '2026-10-04 23:59:59'
    AND end_time < TIMESTAMP '2027-01-10 23:59:59'
    AND NOT coalesce(head_count = 0 AND NOT {BUSINESS_DAY}, false)
    AND (class_name IS NULL OR class_name NOT IN
         (SELECT class_name FROM excluded WHERE class_name IS NOT NULL
          UNION ALL SELECT class_name FROM votes))),
other_matches AS (
  SELECT s.session_id
  FROM others s JOIN active_rules r ON regexp_matches(lower(CASE r.target_column
      WHEN 'class_name' THEN s.class_name WHEN 'instructor' THEN s.instructor
      WHEN 'classroom' THEN s.classroom WHEN 'class_type' THEN s.class_type
      ELSE s.description END), r.key)),
cell_effects AS (
  SELECT room_key, hour_group, weekday_group, CASE WHEN yc > 0 THEN c ELSE 0 END AS c
  FROM fit_cells LEFT JOIN fit_final_c USING (room_key, hour_group, weekday_group)),
predicted AS (
  SELECT o.*, m.m * c.c AS expected
  FROM others o LEFT JOIN fit_m60 m USING (month)
  LEFT JOIN cell_effects c USING (room_key, hour_group, weekday_group)
  WHERE o.room_key IS NOT NULL AND o.session_id NOT IN (SELECT session_id FROM other_matches))"""


ESTIMATED_WEEKLY_ATTENDANCE_SQL = f"""
WITH {predicted_ctes("sub_for IS NULL AND head_count IS NULL")},
together AS (
  SELECT branch_id, week, head_count, NULL AS expected FROM modelled
  UNION ALL SELECT branch_id, week, NULL, expected FROM predicted)
SELECT branch_id, week, count(head_count) AS counted_sessions,
       count_if(head_count IS NULL) AS uncounted_sessions,
       count_if(head_count IS NULL AND expected IS NULL) AS unestimated_sessions,
       coalesce(sum(head_count), 0) AS recorded_attendance,
       coalesce(sum(head_count), 0) + coalesce(sum(expected), 0) AS estimated_attendance
FROM together GROUP BY branch_id, week
"""

SUBSTITUTE_IMPACT_SQL = f"""
WITH {predicted_ctes("sub_for IS NOT NULL AND head_count IS NOT NULL")},
own AS (SELECT branch_id, instructor, avg(residual) AS own_residual FROM scored GROUP BY ALL),
covered AS (
  SELECT branch_id, sub_for AS covered_instructor, count(*) AS covered_sessions,
         avg(head_count - expected) AS substitute_residual
  FROM predicted WHERE expected IS NOT NULL GROUP BY ALL)
SELECT c.*, own_residual, substitute_residual - own_residual AS difference
FROM covered c LEFT JOIN own o ON c.branch_id = o.branch_id AND c.covered_instructor = o.instructor
"""
