"""Model validation and the report history against direct computations."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from classpulse.operators.model import CELL
from classpulse.plans import estimates
from classpulse.plans.scoring import ScoringRun
from classpulse.sources.readers import read_tables
from tests.helpers import canonical


def effects(sessions, sweeps=400):
    """Month and cell effects by plain proportional fitting over a pandas table."""
    cells = sessions.groupby("cell")["head_count"].sum()
    dead = set(cells[cells <= 0].index)
    live = sessions[~sessions["cell"].isin(dead)]
    month = {m: 1.0 for m in live["month"].unique()}
    for _ in range(sweeps):
        weight = live["month"].map(month).groupby(live["cell"]).sum()
        cell = (live.groupby("cell")["head_count"].sum() / weight).to_dict()
        weight = live["cell"].map(cell).groupby(live["month"]).sum()
        month = (live.groupby("month")["head_count"].sum() / weight).to_dict()
    return month, {**cell, **{c: 0.0 for c in dead}}


def test_unseen_errors_match_five_separate_fits(spark, small_dir):
    rows = ScoringRun(spark, small_dir).modelled.select(
        "session_id", "branch_id", "head_count", "month", F.concat_ws("|", *CELL).alias("cell")
    ).toPandas()
    full_month, full_cell = effects(rows)
    rows["fitted"] = rows["month"].map(full_month) * rows["cell"].map(full_cell)
    rows["unseen"] = float("nan")
    for fold in range(5):
        own = rows["session_id"] % 5 == fold
        month, cell = effects(rows[~own])
        rows.loc[own, "unseen"] = rows["month"].map(month) * rows["cell"].map(cell)
    got = {r["branch_id"]: r for r in estimates.validate_attendance_model(spark, small_dir).collect()}
    assert set(got) == set(rows["branch_id"])
    for branch, group in rows.groupby("branch_id"):
        scored = group[group["unseen"].notna()]
        assert got[branch]["num_sessions"] == len(group)
        assert got[branch]["scored_sessions"] == len(scored)
        for name, column in (("unseen_error", "unseen"), ("fitted_error", "fitted")):
            want = (scored["head_count"] - scored[column]).abs().mean()
            assert got[branch][name] == pytest.approx(want, abs=1e-6)


def test_forecast_ignores_later_versions(spark, small_dir, tmp_path):
    rows = estimates.forecast_next_week(spark, small_dir)
    assert 0 < rows.count() == rows.select("session_id").distinct().count()
    sessions = read_tables(spark, small_dir).sessions
    sessions.where("updated_at < timestamp_ntz'2026-12-14'").write.parquet(f"{tmp_path}/class_sessions.parquet")
    for name in ("class_catalog", "cleaning_rules", "holiday_calendar"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    earlier = estimates.forecast_next_week(spark, str(tmp_path))
    assert canonical(rows.collect(), rows.columns) == canonical(earlier.collect(), rows.columns)
