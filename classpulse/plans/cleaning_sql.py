"""Reference SQL (DuckDB dialect) for the cleaning and outlier-vote jobs."""

from classpulse.plans.sessions_sql import (BUSINESS_DAY, CURRENT_SESSIONS_CTE, HOUR_GROUP,
                                           ROOM_KEY, SLOT, WEEK_KEY, WEEKDAY_GROUP)

LIVE_CTE = """
live AS (SELECT * FROM current_sessions
         WHERE canceled IS NOT TRUE AND deleted IS NOT TRUE AND sub_for IS NULL)
"""

ACTIVE_RULES_CTE = """
active_rules AS (
  SELECT rule_id, category, key,
         CASE category WHEN 'classname' THEN 'class_name' WHEN 'instructor' THEN 'instructor'
              WHEN 'classroom' THEN 'classroom' WHEN 'classtype' THEN 'class_type'
              WHEN 'description' THEN 'description' END AS target_column
  FROM cleaning_rules
  WHERE category IN ('classname', 'instructor', 'classroom', 'classtype', 'description')
    AND key IS NOT NULL)
"""

EXCLUDED_CTE = """
excluded AS (SELECT DISTINCT class_name FROM class_catalog WHERE cal_performance = false)
"""

# Pairs of (session, rule) where the rule's key is found in the lower-cased target.
MATCHES_CTE = """
matches AS (
  SELECT s.session_id, r.rule_id
  FROM {source} s JOIN active_rules r ON regexp_matches(lower(CASE r.target_column
      WHEN 'class_name' THEN s.class_name WHEN 'instructor' THEN s.instructor
      WHEN 'classroom' THEN s.classroom WHEN 'class_type' THEN s.class_type
      ELSE s.description END), r.key))
"""

CLEAN_CTES = f"""
{CURRENT_SESSIONS_CTE},
{LIVE_CTE},
{ACTIVE_RULES_CTE},
{EXCLUDED_CTE},
windowed AS (
  SELECT *, strftime(start_time, '%Y%m') AS month, {WEEK_KEY} AS week,
         {BUSINESS_DAY} AS business_day, {HOUR_GROUP} AS hour_group,
         {WEEKDAY_GROUP} AS weekday_group, {SLOT} AS slot, {ROOM_KEY} AS room_key
  FROM live
  WHERE start_time > TIMESTAMP '2026-10-04 23:59:59'
    AND end_time < TIMESTAMP '2027-01-10 23:59:59'),
staged AS (
  SELECT * FROM windowed
  WHERE NOT coalesce(head_count = 0 AND NOT business_day, false)
    AND (class_name IS NULL OR class_name NOT IN (SELECT class_name FROM excluded))
    AND head_count IS NOT NULL),
{MATCHES_CTE.format(source="staged")},
clean AS (
  SELECT session_id, start_time, branch_id, classroom, class_name, class_type, instructor,
         head_count, month, week, business_day, hour_group, weekday_group, slot, room_key
  FROM staged WHERE session_id NOT IN (SELECT session_id FROM matches))
"""

EXCLUDED_CLASSES_SQL = f"WITH {EXCLUDED_CTE} SELECT class_name FROM excluded"

ACTIVE_CLEANING_RULES_SQL = f"WITH {ACTIVE_RULES_CTE} SELECT * FROM active_rules"

TRAILING_WINDOW_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}
SELECT session_id FROM current_sessions
WHERE start_time > TIMESTAMP '2026-10-04 23:59:59' AND end_time < TIMESTAMP '2027-01-10 23:59:59'
"""

LIVE_SESSIONS_SQL = f"WITH {CURRENT_SESSIONS_CTE}, {LIVE_CTE} SELECT session_id FROM live"

DROP_MISSING_COUNTS_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}, {LIVE_CTE}
SELECT session_id, head_count FROM live WHERE head_count IS NOT NULL
"""

DROP_CLOSED_DAY_ZEROS_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}, {LIVE_CTE}
SELECT session_id, CAST(start_time AS DATE) AS start_date FROM live
WHERE start_time IS NOT NULL AND head_count = 0 AND NOT {BUSINESS_DAY}
"""

KEYWORD_EXCLUSION_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}, {LIVE_CTE}, {ACTIVE_RULES_CTE}, {MATCHES_CTE.format(source="live")}
SELECT session_id, rule_id FROM matches
"""

COMPLETE_CASES_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}, {LIVE_CTE}
SELECT session_id FROM live
WHERE head_count IS NOT NULL AND start_time IS NOT NULL AND branch_id IS NOT NULL
  AND classroom IS NOT NULL
"""

EXCLUDE_CLASSES_SQL = f"""
WITH {CURRENT_SESSIONS_CTE}, {LIVE_CTE}, {EXCLUDED_CTE}
SELECT session_id, class_name FROM live WHERE class_name IN (SELECT class_name FROM excluded)
"""

CLEAN_SESSIONS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean"

FREQUENCY_CTES = f"""
{CLEAN_CTES},
frequency AS (
  SELECT lower(class_name) AS class_key, count(*) AS sessions,
         count(*) / (SELECT count(*) FROM clean) AS share,
         (SELECT count(*) FROM clean) AS total
  FROM clean WHERE class_name IS NOT NULL GROUP BY 1),
tail AS (
  SELECT class_key, sessions, running FROM (
    SELECT *, sum(sessions) OVER (ORDER BY sessions DESC, class_key ASC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM frequency)
  WHERE 100 * running > 95 * total),
long_form AS (
  UNPIVOT (SELECT session_id, class_name, head_count, classroom, class_type, instructor, slot
           FROM clean)
  ON classroom, class_type, instructor, slot INTO NAME dimension VALUE value),
bands AS (
  SELECT dimension, value, quantile_cont(head_count, 0.1) AS hc_lower,
         quantile_cont(head_count, 0.9) AS hc_upper
  FROM long_form WHERE value IS NOT NULL GROUP BY 1, 2),
medians AS (
  SELECT m.dimension, m.value, m.class_name, m.median_head_count, b.hc_lower, b.hc_upper
  FROM (SELECT dimension, value, class_name, quantile_cont(head_count, 0.5) AS median_head_count
        FROM long_form
        WHERE value IS NOT NULL AND class_name IS NOT NULL
          AND lower(class_name) IN (SELECT class_key FROM tail)
        GROUP BY 1, 2, 3) m
  LEFT JOIN bands b USING (dimension, value)),
candidates AS (
  SELECT DISTINCT dimension, class_name FROM medians
  WHERE round(median_head_count, 9) >= round(hc_upper, 9)
     OR round(median_head_count, 9) <= round(hc_lower, 9)),
votes AS (
  SELECT class_name, CAST(count(DISTINCT dimension) AS INTEGER) AS votes FROM candidates
  GROUP BY 1 HAVING count(DISTINCT dimension) >= 3),
pruned AS (
  SELECT * FROM clean
  WHERE class_name IS NULL OR class_name NOT IN (SELECT class_name FROM votes))
"""

CLASS_FREQUENCY_SQL = f"WITH {FREQUENCY_CTES} SELECT class_key, sessions, share FROM frequency"
LONG_TAIL_CLASSES_SQL = f"WITH {FREQUENCY_CTES} SELECT * FROM tail"
TAIL_SESSIONS_SQL = f"""
WITH {FREQUENCY_CTES}
SELECT session_id, class_name FROM clean WHERE lower(class_name) IN (SELECT class_key FROM tail)
"""
QUANTILE_BANDS_SQL = f"WITH {FREQUENCY_CTES} SELECT * FROM bands"
TAIL_MEDIANS_SQL = f"WITH {FREQUENCY_CTES} SELECT * FROM medians"
OUTLIER_CANDIDATES_SQL = f"WITH {FREQUENCY_CTES} SELECT * FROM candidates"
OUTLIER_VOTE_SQL = f"WITH {FREQUENCY_CTES} SELECT * FROM votes"
PRUNE_RARE_OUTLIERS_SQL = f"WITH {FREQUENCY_CTES} SELECT * FROM pruned"
