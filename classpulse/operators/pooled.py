"""Statistics of residuals pooled over bootstrap replicates, without a row per replicate.

A row stands for some sessions with one head count and carries the expected counts of its
stratum, an array over the replicates. Its residuals are the head count minus each of them.
Sessions of one group and stratum may share a row, and so one array.
Residuals are put in order once within each session's row; from then on, the residuals up to a value are
counted by looking its place up, and a median is found by bisection: over groups that lie whole in
a task at once, and for groups too large for that in a few passes that only add up counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# More rows than this in one group are not brought into one task.
ROWS_IN_TASK = 100_000
# About so many rows' residuals are worked out at once.
ROWS_AT_ONCE = 20_000
# Equal parts into which a pass over large groups cuts what is left of their range.
CUTS = 4096

STATISTICS = ["mar", "mar_p05", "mar_p95", "mar_range"]


def ordered(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the given floats, with none between neighbours."""
    bits = np.asarray(values, np.float64).view(np.int64)
    return np.where(bits < 0, bits ^ np.int64(0x7FFFFFFFFFFFFFFF), bits)


def from_ordered(numbers: np.ndarray) -> np.ndarray:
    numbers = np.asarray(numbers, np.int64)
    return np.where(numbers < 0, numbers ^ np.int64(0x7FFFFFFFFFFFFFFF), numbers).view(np.float64)


def _up_to(residuals: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many residuals of each row (ascending) are at most the row's limit."""
    rows = np.arange(len(residuals))
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), residuals.shape[1])
    while (open_ := low < high).any():
        middle = (low + high) // 2
        below = open_ & (residuals[rows, np.minimum(middle, residuals.shape[1] - 1)] <= limit)
        low, high = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def grouped_medians(residuals: np.ndarray, times: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Exact median of each group of rows; row i's residuals count ``times[i]`` times.

    Groups begin at ``starts``. For an even count it is the mean of the two middle values.
    """
    residuals = np.sort(residuals, axis=1)
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(residuals)))
    held = np.add.reduceat(times, starts) * residuals.shape[1]
    low = ordered(np.minimum.reduceat(residuals[:, 0], starts))
    high = ordered(np.maximum.reduceat(residuals[:, -1], starts))

    def counted(limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = _up_to(residuals, limit[group])
        return places, np.add.reduceat(places * times, starts)

    while (low < high).any():
        middle = (low & high) + ((low ^ high) >> 1)
        enough = counted(from_ordered(middle))[1] > (held - 1) // 2
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    lower = from_ordered(low)
    places, up_to = counted(lower)
    beyond = np.where(places < residuals.shape[1], residuals[
        np.arange(len(residuals)), np.minimum(places, residuals.shape[1] - 1)], np.inf)
    upper = np.where(up_to > held // 2, lower, np.minimum.reduceat(beyond, starts))
    return (lower + upper) / 2


def _arrays(batch: pa.RecordBatch, keys: Sequence[str]):
    """Group keys, times and residuals of a batch, a row for each of its ``_members``."""
    members = batch["_members"].flatten()
    sharing = np.repeat(np.arange(batch.num_rows), batch["_members"].value_lengths().to_numpy())
    held = {name: members.field(name).to_numpy(zero_copy_only=False)
            for name in [f.name for f in members.type]}
    ids = np.stack([held[k] if k in held else batch[k].to_numpy(zero_copy_only=False)[sharing]
                    for k in keys], axis=1)
    fits = batch["_fits"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return ids, held["_k"], held["head_count"][:, None] - fits[sharing]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``ROWS_AT_ONCE`` members."""
    for batch in (b for b in batches if b.num_rows):
        place = np.cumsum(batch["_members"].value_lengths().to_numpy()) // ROWS_AT_ONCE
        ends = [*(np.flatnonzero(np.diff(place)) + 1), batch.num_rows]
        for start, end in zip([0, *ends], ends):
            yield batch.slice(start, end - start)


def _starts(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]).any(axis=1)])


def _statistics(keys: Sequence[str], median: bool, ids: np.ndarray, times: np.ndarray,
                residuals: np.ndarray) -> pa.RecordBatch:
    starts = _starts(ids)
    means = (np.add.reduceat(residuals * times[:, None], starts)
             / np.add.reduceat(times, starts)[:, None])
    spread = np.maximum.reduceat(residuals, starts) - np.minimum.reduceat(residuals, starts)
    low, high = np.quantile(means, [0.05, 0.95], axis=1)
    middle = grouped_medians(residuals, times, starts) if median else np.full(len(starts), np.nan)
    columns = [middle, low, high, spread.mean(axis=1)]
    return pa.record_batch([pa.array(c) for c in [*ids[starts].T, *columns]],
                           names=[*keys, *STATISTICS])


def _whole_groups(keys: Sequence[str], median: bool):
    """Turns batches sorted by group into statistics; a group may run over several batches."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for batch in _slices(batches):
            part = _arrays(batch, keys)
            last = int(_starts(part[0])[-1])
            if kept and (part[0][-1] == kept[-1][0][-1]).all():
                kept.append(part)  # one group so far, still open
                continue
            done = [*kept, tuple(a[:last] for a in part)]
            kept = [tuple(a[last:] for a in part)]
            if sum(len(p[0]) for p in done):
                yield _statistics(keys, median, *[np.concatenate(a) for a in zip(*done)])
        if kept:
            yield _statistics(keys, median, *[np.concatenate(a) for a in zip(*kept)])
    return summarise


def _shared_packs(keys: Sequence[str], median: bool):
    """Like ``_whole_groups``, for batches sorted by ``_pack``, each of which holds whole groups."""
    def finish(parts: list[tuple]) -> pa.RecordBatch:
        ids, times, residuals = [np.concatenate(a) for a in zip(*parts)]
        order = np.lexsort(ids.T)
        return _statistics(keys, median, ids[order], times[order], residuals[order])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        last = None
        for batch in _slices(batches):
            packs = batch["_pack"].to_numpy()
            for rows in np.split(np.arange(len(packs)), np.flatnonzero(np.diff(packs)) + 1):
                if packs[rows[0]] != last and sum(len(p[0]) for p in kept) >= ROWS_AT_ONCE:
                    yield finish(kept)
                    kept = []
                last = packs[rows[0]]
                kept.append(_arrays(batch.slice(rows[0], len(rows)), keys))
        if kept:
            yield finish(kept)
    return summarise


def _spans(batch: pa.RecordBatch, keys: Sequence[str]):
    """Each group's key, times and residuals in a batch of any order."""
    ids, times, residuals = _arrays(batch, keys)
    order = np.lexsort(ids.T)
    for rows in np.split(order, _starts(ids[order])[1:]):
        yield tuple(ids[rows[0]].tolist()), times[rows], residuals[rows]


def _by_replicate(keys: Sequence[str]):
    """Partial sums and extremes per group and replicate, one row each per task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, list[np.ndarray]] = {}
        for batch in _slices(batches):
            for key, times, residuals in _spans(batch, keys):
                part = [times @ residuals, residuals.min(axis=0), residuals.max(axis=0),
                        np.full(residuals.shape[1], times.sum())]
                old = found.setdefault(key, part)
                if old is not part:
                    found[key] = [old[0] + part[0], np.minimum(old[1], part[1]),
                                  np.maximum(old[2], part[2]), old[3] + part[3]]
        for key, (total, least, most, held) in found.items():
            count = len(total)
            yield pa.record_batch([*[pa.array(np.full(count, k, np.int64)) for k in key],
                                   pa.array(np.arange(count, dtype=np.int32)), pa.array(total),
                                   pa.array(least), pa.array(most), pa.array(held)],
                                  names=[*keys, "_rep", "total", "least", "most", "held"])
    return add_up


def cuts_between(low: int, high: int) -> np.ndarray:
    """Up to ``CUTS`` whole numbers from ``low`` to ``high``, the last one included."""
    parts = min(CUTS, high - low + 1)
    return np.array([low + (high - low) * (k + 1) // parts for k in range(parts)], np.int64)


def _between_cuts(keys: Sequence[str], ranges: dict[tuple, tuple[int, int]]):
    """Counts residuals by the cuts of their group's range; those below it fall to the first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = {key: cuts_between(*limits) for key, limits in ranges.items()}
        found = {key: np.zeros(len(c) + 1, np.int64) for key, c in cuts.items()}
        for batch in _slices(batches):
            for key, times, residuals in _spans(batch, keys):
                places = np.searchsorted(cuts[key], ordered(residuals))
                weights = np.broadcast_to(times[:, None], places.shape)
                found[key] += np.bincount(places.ravel(), weights.ravel(),
                                          len(cuts[key]) + 1).astype(np.int64)
        for key, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch([*[pa.array(np.full(len(at), k, np.int64)) for k in key],
                                   pa.array(at.astype(np.int32)), pa.array(counts[at])],
                                  names=[*keys, "_cut", "held"])
    return count


def _large_medians(rows: DataFrame, keys: list[str],
                   limits: dict[tuple, tuple[float, float, int]]) -> dict[tuple, float]:
    """Medians of few groups of any size: each pass keeps one of ``CUTS`` parts of a range."""
    schema = ", ".join([*(f"{k} long" for k in keys), "_cut int, held long"])
    wanted = {(key, rank): tuple(int(x) for x in ordered(np.array([low, high])))
              for key, (low, high, held) in limits.items() for rank in {(held - 1) // 2, held // 2}}
    while any(low < high for low, high in wanted.values()):
        for which in (min, max):  # the lower and the upper middle value may lie in different parts
            ranges = {}
            for key in limits:
                rank = which(r for k, r in wanted if k == key)
                if wanted[key, rank][0] < wanted[key, rank][1]:
                    ranges[key] = wanted[key, rank]
            if not ranges:
                continue
            here = rows.sparkSession.createDataFrame(list(ranges), ", ".join(
                f"{k} long" for k in keys))
            counted = (rows.join(F.broadcast(here), keys, "left_semi")
                       .mapInArrow(_between_cuts(keys, ranges), schema)
                       .groupBy(*keys, "_cut").agg(F.sum("held").alias("held")).collect())
            held = {key: np.zeros(CUTS + 1, np.int64) for key in ranges}
            for r in counted:
                held[tuple(r[k] for k in keys)][r["_cut"]] = r["held"]
            for key, limits_now in ranges.items():
                cuts, up_to = cuts_between(*limits_now), np.cumsum(held[key])
                for rank in [r for k, r in wanted if k == key and wanted[k, r] == limits_now]:
                    place = int(np.searchsorted(up_to, rank, side="right"))
                    low = limits_now[0] if place == 0 else int(cuts[place - 1]) + 1
                    wanted[key, rank] = (low, int(cuts[place]))
    values = {k: float(from_ordered(np.array([v[0]]))[0]) for k, v in wanted.items()}
    return {key: (values[key, (held - 1) // 2] + values[key, held // 2]) / 2
            for key, (_, _, held) in limits.items()}


def _large_groups(rows: DataFrame, keys: list[str], schema: str, median: bool) -> DataFrame:
    partial = ", ".join([*(f"{k} long" for k in keys), "_rep int, total double, least double",
                         "most double, held long"])
    by_rep = (rows.mapInArrow(_by_replicate(keys), partial).groupBy(*keys, "_rep")
              .agg(F.sum("total").alias("total"), F.min("least").alias("least"),
                   F.max("most").alias("most"), F.sum("held").alias("held")))
    found = by_rep.groupBy(*keys).agg(
        F.min("least").alias("least"), F.max("most").alias("most"), F.sum("held").alias("held"),
        F.percentile(F.col("total") / F.col("held"), F.lit(0.05)).alias("mar_p05"),
        F.percentile(F.col("total") / F.col("held"), F.lit(0.95)).alias("mar_p95"),
        F.avg(F.col("most") - F.col("least")).alias("mar_range")).collect()
    key = {r: tuple(r[k] for k in keys) for r in found}
    medians = dict.fromkeys(key.values(), math.nan)
    if median:
        medians = _large_medians(rows, keys, {key[r]: (r["least"], r["most"], r["held"]) for r in found})
    return rows.sparkSession.createDataFrame(
        [(*key[r], medians[key[r]], r["mar_p05"], r["mar_p95"], r["mar_range"]) for r in found],
        schema)


def _schema(keys: Sequence[str]) -> str:
    return ", ".join([*(f"{k} long" for k in keys), *(f"{s} double" for s in STATISTICS)])


def pooled_statistics(rows: DataFrame, keys: Sequence[str],
                      rows_in_task: int = ROWS_IN_TASK, median: bool = True) -> DataFrame:
    """``mar``, ``mar_p05``, ``mar_p95`` and ``mar_range`` of each group of ``rows``.

    ``rows`` have the group's ``keys`` (bigint), ``head_count``, ``_k`` (sessions, bigint) and
    ``_fits`` (expected counts in replicate order, equally long in all rows). In place of
    ``head_count`` and ``_k``, a row may have ``_members``, an array of such pairs. ``mar`` is the
    median over sessions and replicates; the interval is that of the replicates' means;
    ``mar_range`` is the mean spread within a replicate. Groups of over ``rows_in_task`` pairs
    are summed up where they lie; there is at most one per that many. Without ``median``,
    the costliest of the four, ``mar`` is left out.
    """
    keys = list(keys)
    schema = _schema(keys)
    if "_members" not in rows.columns:
        rows = rows.select(*keys, F.array(F.struct("head_count", "_k")).alias("_members"), "_fits")
    large = rows.groupBy(*keys).agg(F.sum(F.size("_members")).alias("n")).where(F.col("n") > rows_in_task)
    names = [tuple(r[k] for k in keys) for r in large.collect()]
    small = rows
    if names:
        listed = rows.sparkSession.createDataFrame(names, ", ".join(f"{k} long" for k in keys))
        small = rows.join(listed, keys, "left_anti")
    stats = (small.repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(_whole_groups(keys, median), schema))
    if names:
        crowded = rows.join(listed, keys, "left_semi").checkpoint()
        stats = stats.unionByName(_large_groups(crowded, keys, schema, median))
    return stats if median else stats.drop("mar")


def shared_statistics(rows: DataFrame, fits: DataFrame, stratum: Sequence[str], keys: Sequence[str],
                      rows_in_task: int = ROWS_IN_TASK, median: bool = True) -> DataFrame:
    """``pooled_statistics`` of groups that lie together in packs, such as the weeks of a branch.

    ``rows`` have ``_pack`` (bigint, the same in all rows of a group), the group's ``keys``, the
    ``stratum`` columns, ``head_count`` and ``_k``; ``fits`` has ``_fits`` per stratum. A pack gets
    each stratum's expected counts once, however many of its groups and sessions need them.
    Packs of over ``rows_in_task`` rows are taken apart into their groups.
    """
    keys, stratum = list(keys), list(stratum)
    crowded = [r["_pack"] for r in rows.groupBy("_pack").agg(F.count("*").alias("n"))
               .where(F.col("n") > rows_in_task).select("_pack").collect()]
    together = rows
    if crowded:
        listed = rows.sparkSession.createDataFrame([(p,) for p in crowded], "_pack long")
        together = rows.join(listed, "_pack", "left_anti")
    members = F.collect_list(F.struct(*keys, "head_count", "_k")).alias("_members")
    packs = together.groupBy("_pack", *stratum).agg(members).join(fits, stratum)
    stats = (packs.select("_pack", "_members", "_fits").repartition("_pack").sortWithinPartitions("_pack")
             .mapInArrow(_shared_packs(keys, median), _schema(keys)))
    stats = stats if median else stats.drop("mar")
    if crowded:
        members = F.collect_list(F.struct("head_count", "_k")).alias("_members")
        apart = (rows.join(listed, "_pack", "left_semi").groupBy(*keys, *stratum).agg(members)
                 .join(fits, stratum).select(*keys, "_members", "_fits"))
        stats = stats.unionByName(pooled_statistics(apart, keys, rows_in_task, median))
    return stats
