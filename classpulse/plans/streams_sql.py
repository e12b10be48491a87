"""Reference SQL (DuckDB dialect) for the streaming and incremental-load jobs.

After all input is consumed each of them equals a batch result, so the SQL is that
batch result.
"""

from classpulse.plans import history_sql, sessions_sql

STREAM_SESSION_STATE_SQL = sessions_sql.CURRENT_SESSIONS_SQL
MERGE_SESSION_UPDATES_SQL = sessions_sql.CURRENT_SESSIONS_SQL
STREAM_WEEKLY_ATTENDANCE_SQL = history_sql.WEEKLY_ATTENDANCE_TOTALS_SQL
STREAM_VALIDATION_QUARANTINE_SQL = f"""
SELECT session_id, version, problems FROM ({sessions_sql.VALIDATE_SESSIONS_SQL}) WHERE NOT valid
"""
