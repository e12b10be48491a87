import os

import pytest
from pyspark.sql import functions as F

from classpulse.operators import versions
from classpulse.plans import history
from classpulse.sources.readers import read_sessions
from classpulse.streaming import session_state, weekly_attendance
from tests.helpers import canonical


@pytest.fixture(scope="module")
def export(spark, small_dir):
    return read_sessions(spark, os.path.join(small_dir, "class_sessions.parquet"))


def write_parts(export, folder, part, parts=3):
    """Write one share of the export, shuffled, as several files into ``folder``."""
    rows = export.where(F.pmod(F.xxhash64("session_id", "version", "updated_at"), F.lit(2)) == part)
    rows.repartition(parts, F.rand(part)).write.mode("append").parquet(folder)


def test_session_state_survives_restart(spark, export, scratch):
    source, root = f"{scratch}/source", f"{scratch}/run"
    write_parts(export, source, 1)
    session_state.run_session_state(spark, source, f"{root}/table", f"{root}/cp", 1)
    write_parts(export, source, 0)
    got = session_state.run_session_state(spark, source, f"{root}/table", f"{root}/cp", 2)
    again = session_state.run_session_state(spark, source, f"{root}/table", f"{root}/cp", 2)
    want = versions.current_sessions(export)
    cols = want.columns
    assert canonical(got.collect(), cols) == canonical(want.collect(), cols)
    assert again.count() == want.count()


def test_weekly_attendance_matches_batch_totals(spark, export, scratch, small_dir):
    source, root = f"{scratch}/source", f"{scratch}/weekly"
    write_parts(export, source, 0)
    weekly_attendance.run_weekly_attendance(spark, source, root, 1)
    write_parts(export, source, 1)
    got = weekly_attendance.run_weekly_attendance(spark, source, root, 1)
    want = history.weekly_attendance_totals(spark, small_dir)
    cols = ["branch_id", "week", "num_sessions", "total_attendance"]
    assert canonical(got.collect(), cols) == canonical(want.collect(), cols)
