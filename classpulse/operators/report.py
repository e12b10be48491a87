"""Weekly report aggregates at several grains in one pass each.

A report row summarises one group of a grain: ``classDetail`` (branch, week, slot,
class, class type, instructor), ``instructor`` (branch, week, instructor), ``class``
(branch, week, class) and, for attendance roll-ups, ``week``. All grains are computed
with one ``GROUPING SETS`` aggregate; a group with a null key is dropped from that
grain only.

Residual statistics never materialise one row per (session, replicate): sessions
are first counted per (report keys, stratum, head count), and since every session of
a stratum with the same head count has the same residual in a replicate, the
counts become frequencies of exact percentiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.calendar import week_month
from classpulse.operators.model import REPLICATE
from classpulse.operators.pooled import shared_statistics
from classpulse.session import stored

REPORT_GRAINS = {
    "classDetail": ["branch_id", "week", "slot", "class_name", "class_type", "instructor"],
    "instructor": ["branch_id", "week", "instructor"],
    "class": ["branch_id", "week", "class_name"],
}
ROLLUP_GRAINS = {**REPORT_GRAINS, "week": ["week"]}
ALL_KEYS = ["branch_id", "week", "slot", "class_name", "class_type", "instructor"]
GROUP = ["_gid", "_gid2"]


def by_grains(df: DataFrame, grains: dict[str, list[str]], aggs: Sequence[Column],
              extra: Sequence[str] = ()) -> DataFrame:
    """Aggregate at every grain at once; adds ``type`` and keeps all key columns.

    ``extra`` columns are grouped at every grain (for instance the replicate).
    """
    keys = [k for k in ALL_KEYS if any(k in g for g in grains.values())]
    cols = keys + list(extra)
    sets = [[*g, *extra] for g in grains.values()]
    grouped = df.groupingSets(sets, *cols).agg(*aggs, F.grouping_id(*cols).alias("_gid"))
    kind, keep = None, None
    for name, grain in grains.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in grain
                  and c not in extra)
        cond = F.col("_gid") == gid
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
        full = cond
        for k in grain:
            full = full & F.col(k).isNotNull()
        keep = full if keep is None else keep | full
    out = grouped.where(keep).withColumn("type", kind).drop("_gid")
    for k in ALL_KEYS:
        if k not in out.columns:
            out = out.withColumn(k, F.lit(None).cast("string"))
    return out


def attendance_by_grain(sessions: DataFrame, grains: dict[str, list[str]],
                        counted: bool = False) -> DataFrame:
    """Median head count, session count and head-count total per group.

    With ``counted``, a row stands for ``_k`` sessions.
    """
    keys = [k for k in ALL_KEYS if k in sessions.columns]
    held = F.sum("_k") if counted else F.count(F.lit(1))
    by_count = sessions.groupBy(*keys, "head_count").agg(held.alias("_k"))
    return by_grains(by_count, grains, [
        F.percentile("head_count", F.lit(0.5), F.col("_k")).alias("median_attendance"),
        F.sum("_k").cast("bigint").alias("num_sessions"),
        F.sum(F.col("_k") * F.col("head_count")).cast("double").alias("total_attendance"),
    ])


def residual_counts(modelled: DataFrame, strata_cols: Sequence[str]) -> DataFrame:
    """Modelled sessions counted per (report keys, stratum, head count)."""
    return modelled.groupBy(*ALL_KEYS, *strata_cols, "head_count").agg(
        F.count(F.lit(1)).alias("_k"))


def group_ids(name: str, grain: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a grain and its keys.

    Aggregates and joins key on these two longs instead of on all key columns; a collision
    is negligible even for billions of groups.
    """
    keys = [F.col(k) for k in grain]
    return [F.xxhash64(F.lit(name), *keys).alias("_gid"),
            F.xxhash64(F.lit(f"{name}/second"), *keys).alias("_gid2")]


def grain_members(counts: DataFrame, grains: dict[str, list[str]],
                  carry: Sequence[str | Column]) -> DataFrame:
    """One row per (grain group, row of ``counts``), told apart by the group's ids.

    The grains are expanded on the pre-counted rows, which are far fewer than
    (session, replicate) pairs.
    """
    parts = [counts.where(" AND ".join(f"{k} IS NOT NULL" for k in grain))
             .select(*group_ids(name, grain), *carry) for name, grain in grains.items()]
    return reduce(DataFrame.unionByName, parts)


def residual_stats_by_grain(counts: DataFrame, expected: DataFrame,
                            strata_cols: Sequence[str], grains: dict[str, list[str]],
                            bootstrap: bool) -> DataFrame:
    """``mar`` and ``mar_range`` (and ``mar_p05``/``mar_p95`` with replicates) per group id.

    ``expected`` has the stratum columns, ``expected`` and, for the bootstrap,
    ``replicate``. ``mar`` is the median residual pooled over sessions and
    replicates; the interval is the 5%-95% range across replicates of the group's
    mean residual; ``mar_range`` is the mean across replicates of the largest minus
    the smallest residual.

    A stratum's expected counts of all replicates travel as one array of numbers, and the
    statistics are worked out on the arrays (``operators/pooled.py``).
    """
    if bootstrap:
        return replicate_stats_by_grain(counts, expected, strata_cols, grains)
    rows = grain_members(counts, grains, [*strata_cols, "head_count", "_k"])
    residual = F.col("head_count") - F.col("expected")
    return rows.join(expected, list(strata_cols)).groupBy(*GROUP).agg(
        F.percentile(residual, F.lit(0.5), F.col("_k")).alias("mar"),
        (F.max(residual) - F.min(residual)).alias("mar_range"))


def replicate_stats_by_grain(counts: DataFrame, expected: DataFrame, strata_cols: Sequence[str],
                             grains: dict[str, list[str]], median: bool = True) -> DataFrame:
    """Residual statistics over the replicates; groups with the same common keys are packed."""
    common = [k for k in ALL_KEYS if all(k in grain for grain in grains.values())]
    pack = F.xxhash64(F.lit("pack"), *common).alias("_pack")
    rows = grain_members(counts, grains, [pack, *strata_cols, "head_count", "_k"])
    return shared_statistics(rows, replicate_arrays(expected, strata_cols), strata_cols, GROUP, median=median)


def replicate_arrays(expected: DataFrame, strata_cols: Sequence[str]) -> DataFrame:
    """``_fits``: each stratum's expected counts as an array in replicate order."""
    fits = F.array_sort(F.collect_list(F.struct(REPLICATE, "expected")))
    return expected.groupBy(*strata_cols).agg(fits.getField("expected").alias("_fits"))


def with_group_ids(report: DataFrame, grains: dict[str, list[str]]) -> DataFrame:
    """Grain rows with the ids of their group."""
    ids = {name: group_ids(name, grain) for name, grain in grains.items()}
    for place, column in enumerate(GROUP):
        report = report.withColumn(column, F.coalesce(*[
            F.when(F.col("type") == name, both[place]) for name, both in ids.items()]))
    return report


def label_report(df: DataFrame, with_interval: bool, with_branch_name: bool = True) -> DataFrame:
    """Add ``month`` (the week's report month) and ``branch_name``; order the columns."""
    out = df.withColumn("month", week_month("week"))
    cols = ["type", "branch_id"]
    if with_branch_name:
        out = out.withColumn("branch_name", F.col("branch_id").cast("string"))
        cols.append("branch_name")
    cols += ["month", "week", "slot", "class_name", "class_type", "instructor",
             "median_attendance"]
    if "mar" in df.columns:
        cols += ["mar"] + (["mar_p05", "mar_p95"] if with_interval else []) + ["mar_range"]
    cols += ["num_sessions", "total_attendance"]
    out = out.withColumn("branch_id", F.col("branch_id").cast("bigint"))
    return out.select(*cols)


def replicate_spread(modelled: DataFrame, expected: DataFrame, strata_cols: Sequence[str],
                     grains: dict[str, list[str]] = REPORT_GRAINS) -> DataFrame:
    """How residuals vary over the replicates: the weekly report's ``mar_p05``, ``mar_p95`` and
    ``mar_range`` for each of its groups, without working out any median."""
    counts = stored(residual_counts(modelled, strata_cols), "residual-counts")
    spread = replicate_stats_by_grain(counts, expected, strata_cols, grains, median=False)
    groups = with_group_ids(by_grains(counts, grains, [F.sum("_k").alias("num_sessions")]), grains)
    return groups.join(spread, GROUP).select(
        "type", F.col("branch_id").cast("bigint").alias("branch_id"), week_month("week").alias("month"),
        "week", "slot", "class_name", "class_type", "instructor", "mar_p05", "mar_p95", "mar_range")


def weekly_report(modelled: DataFrame, expected: DataFrame, strata_cols: Sequence[str],
                  bootstrap: bool, grains: dict[str, list[str]] = REPORT_GRAINS) -> DataFrame:
    """The report rows of every grain from modelled sessions and expected counts."""
    counts = stored(residual_counts(modelled, strata_cols), "residual-counts")
    attendance = with_group_ids(attendance_by_grain(counts, grains, counted=True), grains)
    residuals = residual_stats_by_grain(counts, expected, strata_cols, grains, bootstrap)
    return label_report(attendance.join(residuals, GROUP), with_interval=bootstrap)
