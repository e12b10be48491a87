"""Reference SQL (DuckDB dialect) for the publishing jobs."""

from classpulse.plans import modelling_sql

# The stored rows of the run date's week (2027-01-10 falls in week 202701).
PUBLISH_FULL_FIT_WEEK_SQL = f"""
WITH {modelling_sql.REPORT_CTES} SELECT * FROM report WHERE week = '202701'
"""
