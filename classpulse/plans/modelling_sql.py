"""Reference SQL (DuckDB dialect) for the model inputs."""

from classpulse.plans.cleaning_sql import FREQUENCY_CTES
from classpulse.plans.sessions_sql import WEEK_MONTH_EXPR

MODELLED_CTE = f"""
{FREQUENCY_CTES},
modelled AS (SELECT * FROM pruned WHERE room_key IS NOT NULL)
"""

MODEL_STRATA_SQL = f"""
WITH {MODELLED_CTE}
SELECT month, room_key, hour_group, weekday_group, count(*) AS sessions,
       sum(head_count) AS head_count_total
FROM modelled GROUP BY ALL
"""

CELL_COLS = "room_key, hour_group, weekday_group"


def full_fit_ctes(source: str, sweeps: int = 60) -> str:
    """CTEs fitting m[month] * c[cell] to ``source`` by ``sweeps`` unrolled
    proportional-fitting sweeps; ends with ``scored``: ``source`` rows with
    ``expected`` and ``residual``. Cells totalling 0 or less get expected 0."""
    parts = [f"""
fit_strata AS (SELECT month, {CELL_COLS}, count(*) AS n, sum(head_count) AS y
               FROM {source} GROUP BY ALL),
fit_cells AS (SELECT {CELL_COLS}, sum(y) AS yc FROM fit_strata GROUP BY ALL),
fit_active AS (SELECT s.* FROM fit_strata s JOIN fit_cells USING ({CELL_COLS}) WHERE yc > 0),
fit_months AS (SELECT month, sum(y) AS ym FROM fit_active GROUP BY month),
fit_m0 AS (SELECT month, CASE WHEN ym > 0 THEN 1.0 ELSE 0.0 END AS m FROM fit_months)"""]
    for k in range(1, sweeps + 1):
        parts.append(f"""
fit_c{k} AS (SELECT {CELL_COLS}, coalesce(sum(y) / nullif(sum(n * m), 0), 0.0) AS c
             FROM fit_active JOIN fit_m{k - 1} USING (month) GROUP BY ALL),
fit_m{k} AS (SELECT month, CASE WHEN any_value(ym) > 0
                  THEN any_value(ym) / nullif(sum(n * c), 0) ELSE 0.0 END AS m
             FROM fit_active JOIN fit_c{k} USING ({CELL_COLS}) JOIN fit_months USING (month)
             GROUP BY month)""")
    parts.append(f"""
fit_final_c AS (SELECT {CELL_COLS}, coalesce(sum(y) / nullif(sum(n * m), 0), 0.0) AS c
                FROM fit_active JOIN fit_m{sweeps} USING (month) GROUP BY ALL),
fitted AS (SELECT s.month, s.room_key, s.hour_group, s.weekday_group, s.n AS sessions,
                  coalesce(m.m * c.c, 0.0) AS expected
           FROM fit_strata s LEFT JOIN fit_m{sweeps} m USING (month)
           LEFT JOIN fit_final_c c USING ({CELL_COLS})),
scored AS (SELECT src.*, f.expected, src.head_count - f.expected AS residual
           FROM {source} src JOIN fitted f USING (month, {CELL_COLS}))""")
    return ",".join(parts)


SCORED_CTES = f"{MODELLED_CTE}, {full_fit_ctes('modelled')}"

POISSON_FIT_SQL = f"""
WITH {SCORED_CTES}
SELECT month, room_key, hour_group, weekday_group, expected FROM fitted
"""

SESSION_RESIDUALS_SQL = f"""
WITH {SCORED_CTES}
SELECT session_id, head_count, expected, residual FROM scored
"""

MEDIAN_RESIDUAL_SQL = f"""
WITH {SCORED_CTES}
SELECT week, median(residual) AS mar, count(*) AS num_sessions,
       sum(head_count) AS total_attendance
FROM scored GROUP BY week
"""

REPORT_KEYS = ["branch_id", "week", "slot", "class_name", "class_type", "instructor"]
REPORT_GRAINS = {
    "classDetail": REPORT_KEYS,
    "instructor": ["branch_id", "week", "instructor"],
    "class": ["branch_id", "week", "class_name"],
}


def _report_grain(kind: str, keys: list[str]) -> str:
    select = ", ".join(k if k in keys else f"NULL AS {k}" for k in REPORT_KEYS)
    return f"""
SELECT '{kind}' AS type, {select}, median(head_count) AS median_attendance,
       median(residual) AS mar, max(residual) - min(residual) AS mar_range,
       count(*) AS num_sessions, sum(head_count) AS total_attendance
FROM scored WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)} GROUP BY {", ".join(keys)}"""


REPORT_CTES = f"""
{SCORED_CTES},
report_grains AS ({" UNION ALL ".join(_report_grain(k, v) for k, v in REPORT_GRAINS.items())}),
report AS (
  SELECT type, CAST(branch_id AS BIGINT) AS branch_id, CAST(branch_id AS VARCHAR) AS branch_name,
         {WEEK_MONTH_EXPR} AS month, week, slot, class_name, class_type, instructor,
         median_attendance, mar, mar_range, num_sessions, total_attendance
  FROM report_grains),
detail AS (SELECT * FROM report WHERE type = 'classDetail'),
ratios AS (
  SELECT class_name, count(*) AS detail_rows, count_if(round(mar, 9) > 0) AS positive_rows,
         count_if(round(mar, 9) > 0) / count(*) AS ratio
  FROM detail GROUP BY class_name),
instructors AS (SELECT class_name, count(DISTINCT instructor) AS instructors
                FROM detail GROUP BY class_name),
biased AS (
  SELECT class_name, CASE WHEN 10 * positive_rows < detail_rows THEN 'low' ELSE 'high' END AS bias
  FROM ratios JOIN instructors USING (class_name)
  WHERE instructors > 1
    AND (10 * positive_rows < detail_rows OR 10 * positive_rows > 9 * detail_rows))
"""

FULL_FIT_WEEKLY_REPORT_SQL = f"WITH {REPORT_CTES} SELECT * FROM report"

POSITIVE_RATIO_SQL = f"WITH {REPORT_CTES} SELECT * FROM ratios"

INSTRUCTORS_PER_CLASS_SQL = f"WITH {REPORT_CTES} SELECT * FROM instructors"

BIASED_CLASSES_SQL = f"WITH {REPORT_CTES} SELECT * FROM biased"

ADJUSTMENT_GATE_SQL = f"""
WITH {REPORT_CTES}
SELECT (SELECT count(DISTINCT class_name) FROM detail) AS classes,
       (SELECT count(*) FROM biased WHERE bias = 'low') AS low,
       (SELECT count(*) FROM biased WHERE bias = 'high') AS high,
       10 * ((SELECT count(*) FROM biased)) >= (SELECT count(DISTINCT class_name) FROM detail)
         AS refit
"""

ADJUSTMENT_GROUPS_SQL = f"""
WITH {REPORT_CTES}
SELECT m.session_id, CASE b.bias WHEN 'low' THEN 'Group1' WHEN 'high' THEN 'Group2'
                     ELSE 'Group0' END AS adjustment_group
FROM modelled m LEFT JOIN biased b USING (class_name)
"""
