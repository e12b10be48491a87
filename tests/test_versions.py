from datetime import datetime

from pyspark.sql import functions as F

from classpulse.operators.versions import current_sessions, with_superseded_at
from tests.helpers import canonical, session_rows

# Made-up versions: session 2 was cancelled later, session 3 was called off and then held.
VERSIONS = [dict(session_id=1, version=1, head_count=4.0), dict(session_id=1, version=3, head_count=5.0),
            dict(session_id=1, version=3, head_count=5.0), dict(session_id=2, version=1),
            dict(session_id=2, version=2, canceled=True), dict(session_id=3, version=1, canceled=True),
            dict(session_id=3, version=2, canceled=None)]
HELD = "NOT canceled <=> true"


def test_wanted_states_are_those_of_all_current_sessions(spark):
    sessions = session_rows(spark, VERSIONS)
    few = current_sessions(sessions, F.expr(HELD))
    assert canonical(few.collect(), few.columns) == canonical(
        current_sessions(sessions).where(HELD).collect(), few.columns)
    assert {(r.session_id, r.version) for r in few.collect()} == {(1, 3), (3, 2)}


def test_wanted_versions_are_dealt_out_before_they_are_put_in_order(spark):
    few = current_sessions(session_rows(spark, VERSIONS), F.expr(HELD), versions_in_task=2)
    steps = few._jdf.queryExecution().sparkPlan().toString().splitlines()
    dealt = next(k for k, step in enumerate(steps) if "Exchange" in step or "Repartition" in step)
    assert ", 4)" in steps[dealt] or ", 4," in steps[dealt]
    assert not any("Sort" in step or "WindowGroupLimit" in step for step in steps[dealt:])
    assert {(r.session_id, r.version) for r in few.collect()} == {(1, 3), (3, 2)}


def test_unwanted_versions_still_supersede_others(spark):
    times = [datetime(2026, 12, day) for day in (1, 5, 5, 2, 3, 4, 9)]
    sessions = session_rows(spark, [{**v, "updated_at": t} for v, t in zip(VERSIONS, times)])
    found = {(r.session_id, r.version): r.superseded_at for r in with_superseded_at(sessions, F.expr(HELD)).collect()}
    assert found == {(1, 1): times[1], (1, 3): None, (2, 1): times[4], (3, 2): None}
    assert with_superseded_at(sessions, F.expr(HELD)).count() == 4
