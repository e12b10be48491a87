"""The stored report: parts partitioned by week.

A part holds the whole report or some weeks of it, and for each week the newest part
counts. Rows are computed first, and an empty result is refused, so a failed, stopped or
empty run never harms the stored report; a rerun leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classpulse.session import stored
from classpulse.sources.parts import CHANGES, WHOLE, PartedTable


class EmptyReportError(RuntimeError):
    pass


def _materialise(rows: DataFrame, what: str) -> DataFrame:
    rows = stored(rows, "report-rows")
    if rows.isEmpty():
        raise EmptyReportError(f"refusing to write an empty {what}; the store is unchanged")
    return rows


def _parts(spark: SparkSession, store: str | PartedTable) -> PartedTable:
    return store if isinstance(store, PartedTable) else PartedTable(spark, store)


def replace_report(report: DataFrame, store: str | PartedTable) -> DataFrame:
    """Replace the whole stored report at ``store`` with ``report``."""
    rows = _materialise(report, "report")
    _parts(report.sparkSession, store).write(rows, WHOLE, "week")
    return rows


def replace_weeks(report: DataFrame, store: str | PartedTable, weeks: Sequence[str],
                  allow_empty: bool = False) -> DataFrame:
    """Replace the stored rows of ``weeks`` with the report's rows of those weeks.

    A week without rows gets a single row without a ``type``, which replaces what was
    stored and which ``read_report`` leaves out. Unless ``allow_empty`` is set, an
    error is raised if no week has any row.
    """
    rows = report.where(F.col("week").isin(list(weeks)))
    rows = stored(rows, "report-rows") if allow_empty else _materialise(
        rows, f"report for weeks {list(weeks)}")
    filled = {r["week"] for r in rows.select("week").distinct().collect()}
    emptied = report.sparkSession.createDataFrame(
        [(w,) for w in weeks if w not in filled], "week string")
    replaced = rows.unionByName(emptied, allowMissingColumns=True)
    _parts(report.sparkSession, store).write(replaced, CHANGES, "week")
    return rows


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored report with its declared schema; ``week`` is read as text."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    stored = PartedTable(spark, path).read(columns)
    if stored is None:
        raise FileNotFoundError(f"no stored report at {path}")
    newest = stored.groupBy("week").agg(F.max("part").alias("part"))
    return (stored.join(newest, ["week", "part"], "left_semi")
            .where("type IS NOT NULL").select(*schema.fieldNames()))


def replaced_parts(parts: PartedTable) -> dict[str, str]:
    """Parts of a stored report that no longer count, each with the part that replaced it.

    These are all parts before the newest whole report, and refreshed weeks that have all
    been refreshed again. The newest whole report stays even if every week of it was
    refreshed: without it, older parts would count again.
    """
    current = parts.current()
    # What a whole report replaced, the first one after it did.
    found, whole = {}, None
    for name in reversed(parts.complete()):
        if whole:
            found[name] = whole
        whole = name if name.endswith(WHOLE) else whole
    next_written: dict[str, str] = {}
    for name in reversed(current):
        weeks = parts.partitions(name)
        if name.endswith(CHANGES) and weeks and weeks <= next_written.keys():
            found[name] = max(next_written[w] for w in weeks)
        next_written |= dict.fromkeys(weeks, name)
    return found


def clear_replaced(parts: PartedTable, readers_take: timedelta) -> dict[str, str]:
    """Delete replaced parts that no running reader can still need.

    A reader picks its parts when it starts, so a part may be needed until ``readers_take``
    after it was replaced. Only parts written through ``parts`` are deleted; those of other
    runs are theirs to clear. Returns every complete part from before the call with what
    became of it: ``current``, ``deleted`` or ``replaced`` (still stored).
    """
    names, replaced = parts.complete(), replaced_parts(parts)
    now = datetime.now(UTC)
    deleted = parts.drop([n for n, by in replaced.items()
                          if now - parts.completed_at(by) >= readers_take])
    return {n: "deleted" if n in deleted else "replaced" if n in replaced else "current"
            for n in names}
