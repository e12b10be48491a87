"""Bootstrap resamples in which every room, month and time group occurs.

Drawing N sessions with replacement again and again until no level is missing may never
end where many rooms are small. Three facts give the same distribution in a few passes:

- Drawing N times is the same as drawing every session a Poisson number of times, given
  that the numbers sum to N.
- Levels with many sessions are never missed in practice. Small rooms are drawn one by one,
  each given that it occurs; the few sessions of rare months and time groups, and the small
  rooms they lie in, are redrawn together until they cover their levels.
- The sessions of large rooms get the draws that are then left. How likely that number is
  for them decides whether the small rooms' draws stand or are made again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.operators.bootstrap import draw_sessions

# Expected draws from which on a level counts as never missed (once in 10^17 resamples).
SURE_DRAWS = 40
# Random numbers that a task holds at once.
NUMBERS_AT_ONCE = 2_000_000


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number (the SplitMix64 finaliser)."""
    x = numbers + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _streams(seed: int, attempt: int, replicates: Sequence[int]) -> np.ndarray:
    """The number that one attempt at a replicate derives all its random numbers from."""
    return np.array([np.random.SeedSequence([seed, attempt, r]).generate_state(1, np.uint64)[0]
                     for r in replicates], np.uint64)


def room_draws(ids: np.ndarray, sizes: np.ndarray, sure: np.ndarray, rate: float,
               streams: np.ndarray) -> np.ndarray:
    """How often each session is drawn (rows) in each stream (columns), ``rate`` on average.

    Sessions lie room by room, ``sizes`` in each. Every room is drawn at least once, except
    where ``sure`` says that it need not be. Results depend only on ids and streams.
    """
    numbers = _mixed(_mixed(ids.astype(np.int64).view(np.uint64))[:, None] ^ streams[None, :])
    uniform = (numbers >> np.uint64(11)) * 2.0 ** -53
    chances = np.cumsum([rate ** (k - 1) / math.factorial(k) for k in range(1, 40)])
    steps = chances[:-1] / chances[-1]
    draws = np.zeros(uniform.shape, np.int16)
    starts = np.cumsum(sizes) - sizes
    seen = np.repeat(sure[:, None], len(streams), axis=1)
    for place in range(int(sizes.max(initial=0))):
        rooms = np.flatnonzero(sizes > place)
        left = (sizes[rooms] - place)[:, None]
        missed = math.exp(-rate) * np.expm1(-rate * (left - 1)) / np.expm1(-rate * left)
        none = np.where(seen[rooms], math.exp(-rate), missed)
        above = (uniform[starts[rooms] + place] - none) / (1 - none)
        times = np.where(above < 0, 0, 1 + np.searchsorted(steps, above, side="right"))
        draws[starts[rooms] + place] = times
        seen[rooms] |= times > 0
    return draws


def _rare_levels(sessions: DataFrame, factors: Sequence[str], most: int) -> list[tuple]:
    """(factor, value) of the levels with at most ``most`` sessions."""
    levels = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value"))
                                 for f in factors]))
    return sorted(map(tuple, sessions.select(levels.alias("level")).groupBy("level").count()
                      .where(F.col("count") <= most).select("level.*").collect()))


def _with_part(sessions: DataFrame, key: str, room: str, levels: list[tuple],
               most: int) -> DataFrame:
    """Sessions with their ``part``: ``common``, ``room`` (a small room) or ``level`` (in a rare
    level, or in a small room with such a session); ``small`` tells whether the room is small."""
    rare: Column = reduce(or_, [F.col(f) == v for f, v in levels], F.lit(False))
    rooms = (sessions.groupBy(room).agg(F.count_if(~rare).alias("held"), F.max(rare).alias("tied"))
             .where(F.col("held") <= most).select(room, "tied"))
    part = (F.when(F.col("tied") | rare, "level").when(F.col("tied").isNotNull(), "room")
            .otherwise("common"))
    return sessions.join(rooms, room, "left").select(
        key, room, *sorted({f for f, _ in levels} - {room}), part.alias("part"),
        F.col("tied").isNotNull().alias("small"))


def _rate(total: int, sizes: list[tuple[int, int]]) -> float:
    """Draws per session at which ``total`` are expected, given that all small rooms occur.

    ``sizes`` are pairs of a size and the number of small rooms that have it.
    """
    low, high = 1e-9, 1.0
    others = total - sum(size * rooms for size, rooms in sizes)
    for _ in range(50):
        rate = (low + high) / 2
        drawn = others * rate + sum(rooms * size * rate / -math.expm1(-size * rate)
                                    for size, rooms in sizes)
        low, high = (rate, high) if drawn < total else (low, rate)
    return high


def _chance(draws: int, expected: float) -> float:
    """How likely a Poisson number is, relative to the likeliest one."""
    if draws < 0 or expected == 0:
        return float(draws == 0)
    top = math.floor(expected)
    return math.exp((draws - top) * math.log(expected) - math.lgamma(draws + 1) + math.lgamma(top + 1))


class _LevelPart:
    """Sessions of rare levels and the small rooms tied to them: a bounded number, held here."""

    def __init__(self, rows: pd.DataFrame, key: str, room: str, levels: list[tuple]):
        # A session in a large room stands alone: its room occurs without it.
        rows = rows.assign(alone=rows[key].where(~rows.small, 0)).sort_values(["alone", room, key])
        groups = rows.groupby(["alone", room], sort=False)
        self.ids = rows[key].to_numpy(np.int64)
        self.sizes = groups.size().to_numpy(np.int64)
        self.sure = ~groups.small.first().to_numpy(bool)
        self.members = [(rows[f] == v).to_numpy() for f, v in levels]

    def draws(self, rate: float, streams: np.ndarray) -> np.ndarray:
        """Draws that cover every rare level, made again where they don't."""
        found = np.zeros((len(self.ids), len(streams)), np.int16)
        todo, streams = np.arange(len(streams)), streams.copy()
        while len(todo) and len(self.ids):
            made = room_draws(self.ids, self.sizes, self.sure, rate, streams[todo])
            whole = np.all([made[m].any(axis=0) for m in self.members], axis=0)
            found[:, todo[whole]] = made[:, whole]
            todo = todo[~whole]
            streams[todo] = _mixed(streams[todo])
        return found


def _rooms_in(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = batch.column(0).flatten().to_numpy()
    sizes = batch.column(0).value_lengths().to_numpy().astype(np.int64)
    return ids, sizes, np.zeros(len(sizes), bool)


def _room_totals(rooms: DataFrame, rate: float, streams: np.ndarray) -> np.ndarray:
    """Draws that all small rooms take together in each stream."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(streams), np.int64)
        for batch in batches:
            held = _rooms_in(batch)
            width = max(1, NUMBERS_AT_ONCE // max(1, len(held[0])))
            for at in range(0, len(streams), width):
                part = slice(at, at + width)
                totals[part] += room_draws(*held, rate, streams[part]).sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(streams)), pa.int32()),
                                          pa.array(totals)], ["stream", "total"])

    totals = np.zeros(len(streams), np.int64)
    for row in rooms.mapInArrow(add, "stream int, total long").groupBy("stream").sum("total").collect():
        totals[row[0]] = row[1]
    return totals


def _draw_rooms(rooms: DataFrame, key: str, rate: float, streams: np.ndarray) -> DataFrame:
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, NUMBERS_AT_ONCE // len(streams) // SURE_DRAWS)
            for at in range(0, len(batch), step):
                held = _rooms_in(batch.slice(at, step))
                yield pa.RecordBatch.from_pydict(_as_columns(
                    key, held[0], room_draws(*held, rate, streams)))

    return rooms.mapInArrow(draw, f"{key} long, draws array<smallint>")


def _as_columns(key: str, ids: np.ndarray, draws: np.ndarray) -> dict[str, pa.Array]:
    ends = np.arange(len(ids) + 1, dtype=np.int32) * draws.shape[1]
    return {key: pa.array(ids), "draws": pa.ListArray.from_arrays(ends, draws.ravel())}


def draw_complete(sessions: DataFrame, times: Sequence[str], room: str = "room_key",
                  replicates: int = 100, seed: int = 7919, key: str = "session_id") -> DataFrame:
    """``key`` and ``draws`` as ``draw_sessions`` gives them, with no level missing anywhere.

    Each replicate is distributed like N draws with replacement, redrawn as a whole until every
    value of ``room`` and of each column in ``times`` occurs. The columns in ``times`` have few
    values; ``room`` may have any number. Ids are unique and no factor is null. The same seed
    gives the same rows under any partitioning; an empty table has no rows.

    Where nearly all sessions lie in small rooms, attempts grow with the square root of N.
    """
    total, most = sessions.count(), SURE_DRAWS
    while True:
        levels = _rare_levels(sessions, times, most)
        parts = _with_part(sessions, key, room, levels, most).checkpoint()
        sizes = [tuple(r) for r in parts.where("small").groupBy(room).agg(F.count("*").alias("size"))
                 .groupBy("size").count().collect()]
        common = parts.where("part = 'common'")
        held, rate = common.count(), _rate(total, sizes)
        if not held or most * rate >= SURE_DRAWS / 2:
            break
        most *= 2
    tied = _LevelPart(parts.where("part = 'level'").toPandas(), key, room, levels)
    rooms = (parts.where("part = 'room'").groupBy(room)
             .agg(F.sort_array(F.collect_list(key)).alias("ids")).select("ids").checkpoint())

    streams = np.zeros(replicates, np.uint64)
    left, of_levels = [0] * replicates, np.zeros((len(tied.ids), replicates), np.int16)
    todo, attempt, tries = list(range(replicates)), 0, 4
    while todo and total:
        made = [_streams(seed, a, todo) for a in range(attempt, attempt + tries)]
        taken = _room_totals(rooms, rate, np.concatenate(made)).reshape(tries, -1)
        waiting = np.arange(len(todo))
        for k in range(tries):
            draws = tied.draws(rate, made[k][waiting])
            rest = total - taken[k][waiting] - draws.sum(axis=0, dtype=np.int64)
            stands = np.array([np.random.default_rng([seed, attempt + k, todo[w], 1]).random()
                               < _chance(int(n), rate * held) for w, n in zip(waiting, rest)], bool)
            for at in np.flatnonzero(stands):
                r = todo[waiting[at]]
                streams[r], left[r], of_levels[:, r] = made[k][waiting[at]], int(rest[at]), draws[:, at]
            waiting = waiting[~stands]
            if not len(waiting):
                break
        todo, attempt, tries = [todo[w] for w in waiting], attempt + tries, min(2 * tries, 256)

    drawn = _draw_rooms(rooms, key, rate, streams)
    if len(tied.ids):
        drawn = drawn.union(sessions.sparkSession.createDataFrame(
            pa.table(_as_columns(key, tied.ids, of_levels)), drawn.schema))
    return drawn.union(draw_sessions(common, replicates, seed, key, totals=left)) if held else drawn
