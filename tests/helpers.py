"""Helpers shared by the tests: building session rows and comparing results."""

from __future__ import annotations

import math
from datetime import datetime

import pandas as pd

from classpulse.sources.schemas import SESSION_COLUMNS, SESSION_SCHEMA

BASE_ROW = dict(session_id=1, version=2, updated_at=datetime(2026, 12, 1, 12, 0),
                start_time=datetime(2026, 12, 1, 9, 0), end_time=datetime(2026, 12, 1, 10, 0),
                start_hour=9, weekday="Tuesday", branch_id=7, classroom="Studio A",
                class_name="Hot Yoga", class_type="Yoga", instructor="Ana Example",
                description="Open class", head_count=12.0, canceled=False, deleted=False,
                sub_for=None)


def session_rows(spark, rows: list[dict]):
    """Made-up session versions for a test, every unspecified field from BASE_ROW."""
    full = [tuple({**BASE_ROW, **r}[c] for c in SESSION_COLUMNS) for r in rows]
    return spark.createDataFrame(full, SESSION_SCHEMA)


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        v = round(v, 6) + 0.0
        return str(int(v)) if v == int(v) and abs(v) < 1e15 else f"{v:.6f}"
    if isinstance(v, (list, tuple)):
        return str([_cell(x) for x in v])
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _cell(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    text = str(v)
    return text[:-9] if text.endswith(" 00:00:00") else text


def canonical(rows, columns) -> list[tuple]:
    """Rows as sorted tuples of normalised text, for order-free comparison."""
    if isinstance(rows, pd.DataFrame):
        records = rows[columns].itertuples(index=False, name=None)
    else:
        records = ([r[c] for c in columns] for r in rows)
    return sorted(tuple(_cell(v) for v in rec) for rec in records)
