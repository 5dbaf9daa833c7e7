"""Sessionization with an idle gap and a maximum session duration.

For one user's click times ``t[0] <= t[1] <= ...`` in whole seconds::

    d[0] = 0,  d[i] = t[i] - t[i-1]
    a click starts a session if it is the first, if d[i] >= gap, or if
    t[i] - (start of the current session) >= cap; otherwise it keeps that start
    activity_time[i] = 0 if d[i] > gap else d[i]
    session_id = md5(start as yyyy-MM-ddTHH:mm:ss.000Z, then the user id)

The gap rule looks back one click. The cap rule is sequential: each start
depends on the previous one, and the cap restarts at the click that crosses it
rather than on a fixed grid.  The plan keeps every step parallel:

1. Where clicks are read, collapse repeated ones into distinct seconds with a count and
   pack them into one row per user and chunk, a chunk being a day or one cap.  So a heavy
   user costs at most one entry per second, and rows are few before anything is shuffled.
2. Deal these rows by ``(user, chunk)`` and merge each chunk into one row.  A chunk is summed up as a
   step function: when the session carried into it ends, and when the one carried out of it ends in turn.
3. One ordered pass over these summaries follows every user from chunk to chunk
   and notes what is carried in.  It holds one chunk's summary at a time.
4. The note is joined to the packed chunk, and its seconds are labelled.

Steps 1, 2 and 4 work on all chunks of a batch at once with array operations; no task
needs more than one chunk of one user's distinct seconds in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import seconds_to_timestamp, session_id, session_key
from eventide.operators.ordered import (DAY_SECONDS, compact_seconds, with_bucket,
                                        with_previous, with_running)


@dataclass(frozen=True)
class SessionRules:
    """Idle gap and maximum duration, in seconds."""

    gap: int = 3600
    cap: int = 7200

    @property
    def chunk_seconds(self) -> int:
        # A chunk must be at least one cap wide so that a session carried over
        # an empty chunk can no longer hold the next click.
        return max(DAY_SECONDS, self.cap)


DEFAULT_RULES = SessionRules()
PART = 1 << 17
GATHERED = 1 << 18


def activity_seconds(d_col, gap: int):
    """Gap credited as activity: the gap itself, or 0 when it exceeds ``gap``."""
    d = F.col(d_col) if isinstance(d_col, str) else d_col
    return F.when(d > F.lit(gap), F.lit(0)).otherwise(d).cast("long")


def previous_seconds(clicks: DataFrame, key: str = "user_id", t: str = "t") -> DataFrame:
    """Distinct seconds per key: ``key, t, n, bucket, prev, d``, as in :func:`click_timeline`."""
    secs = with_previous(with_bucket(compact_seconds(clicks, key, t), t), key, t, out="prev")
    return secs.withColumn("d", F.coalesce(F.col(t) - F.col("prev"), F.lit(0)).cast("long"))


def click_timeline(clicks: DataFrame, rules: SessionRules = DEFAULT_RULES,
                   key: str = "user_id", t: str = "t") -> DataFrame:
    """Distinct seconds per key with their ordered context.

    Returns ``key, t, n, bucket, prev, d, head, burst`` where ``n`` counts the
    clicks in that second, ``prev`` is the key's previous distinct second,
    ``d`` is ``t - prev`` (0 for the first), ``head`` is the first second of
    the burst and ``burst`` numbers the bursts from 0.
    """
    secs = previous_seconds(clicks, key, t)
    opens = F.col("prev").isNull() | (F.col("d") >= F.lit(rules.gap))
    return with_running(secs, key, t, [
        ("head", F.when(opens, F.col(t)), "max"),
        ("burst", F.when(opens & F.col("prev").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"), "sum"),
    ])


# --- sessions within and across chunks ------------------------------------------

def _changes(users: pa.Array) -> np.ndarray:
    """Whether each user differs from the one before; the first counts as different."""
    return np.append(True, pc.not_equal(users[1:], users[:-1]).to_numpy(zero_copy_only=False)) if len(users) else np.zeros(0, bool)


def _whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Ordered rows in batches that end with a chunk, and where chunks begin. The first two columns are user and chunk."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        begins = _chunk_begins(batch)
        if len(begins) < 2:
            held = batch if len(batch) else None
            continue
        yield batch.slice(0, begins[-1]), begins[:-1]
        held = batch.slice(begins[-1])
    if held is not None:
        yield held, _chunk_begins(held)


def _chunk_begins(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(_changes(batch.column(0)) | np.diff(batch.column(1).to_numpy(), prepend=-1).astype(bool)) if len(batch) else np.zeros(0, int)


def _distinct(owner: np.ndarray, t: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of owner number and second in order, with the sum of their counts."""
    if not len(t):
        return owner, t, n
    # One number for both sorts fastest. It fits 64 bits for GATHERED owners and all times that Spark knows.
    low, span = int(t.min()), int(t.max()) - int(t.min()) + 1
    place = owner * span + (t - low)
    steps = np.diff(place)
    if (steps > 0).all():
        return owner, t, n
    if (steps < 0).any():
        order = np.argsort(place)
        place, n = place[order], n[order]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return place[first] // span, place[first] % span + low, np.add.reduceat(n, first)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Clicks in groups of up to GATHERED: users, and per distinct second the user's number, the second and its count.

    A group is passed on only if it is still half full once repeated clicks are collapsed, so a user's
    busy day alone never fills one.
    """
    held: list[pa.RecordBatch] = []
    size = 0

    def collapsed() -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        users = table.column(0).combine_chunks().dictionary_encode("encode")
        return users.dictionary, *_distinct(users.indices.to_numpy().astype(np.int64), *(table.column(i).to_numpy() for i in (1, 2)))

    for whole in batches:
        for at in range(0, len(whole), GATHERED // 16):
            batch = whole.slice(at, GATHERED // 16)
            held.append(pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.ones(len(batch), np.int64))], ["user", "t", "n"]))
            size += len(batch)
            if size > GATHERED - GATHERED // 16:
                users, owner, t, n = collapsed()
                if len(t) > GATHERED // 2:
                    yield users, owner, t, n
                    held, size = [], 0
                else:
                    held, size = [pa.RecordBatch.from_arrays([users.take(pa.array(owner)), pa.array(t), pa.array(n)], ["user", "t", "n"])], len(t)
    if held:
        yield collapsed()


def _lists(begins: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """Values as one list for each place where one begins."""
    bounds = pa.array(np.append(begins, len(values[0])).astype(np.int32))
    return [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in values]


def _collapsed(rules: SessionRules, names: list[str]):
    """Clicks of a part of the input as one row per user and chunk: its first second, and all distinct ones with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, owner, t, n in _gathered(batches):
            chunk = t // rules.chunk_seconds
            begins = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (chunk[1:] != chunk[:-1]))) if len(t) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([users.take(pa.array(owner[begins])), pa.array(chunk[begins]), pa.array(t[begins]), *_lists(begins, t, n)], names)

    return run


class _Runs:
    """Ordered seconds of whole chunks, cut into runs: a run ends with an idle gap or with its chunk."""

    def __init__(self, t: np.ndarray, chunk: np.ndarray, begins: np.ndarray, rules: SessionRules):
        self.t, self.cap, self.width = t, rules.cap, rules.chunk_seconds
        opens = np.diff(t, prepend=0) >= rules.gap
        opens[begins] = True
        self.heads = np.flatnonzero(opens)
        self.run = np.cumsum(opens) - 1
        self.ends = np.append(self.heads[1:], len(t))
        # Runs lie so far apart on this scale that a session's end never reaches into the next one.
        self.place = self.run * (self.width + self.cap) + t - chunk * self.width
        self.following = np.minimum(np.searchsorted(self.place, self.place + self.cap), self.ends[self.run])

    def last_starts(self) -> np.ndarray:
        """For each second, if a session starts there, the last one that starts in the same run."""
        last = np.where(self.following < self.ends[self.run], self.following, np.arange(len(self.t)))
        while not np.array_equal(further := last[last], last):
            last = further
        return last

    def starts(self, first: np.ndarray) -> np.ndarray:
        """Whether a session starts at each second, given the first start in every run."""
        found = np.zeros(len(self.t), bool)
        run = np.flatnonzero(first < self.ends)
        at = first[run]
        while len(at):
            found[at] = True
            at = self.following[at]
            at, run = at[at < self.ends[run]], run[at < self.ends[run]]
        return found


def _packed(rules: SessionRules, names: list[str]):
    """Per chunk its first and last second, as steps when the session carried out of it ends, and all its seconds with their counts.

    If the session carried in ends by ``upto[i]`` at the latest, the one carried out ends at ``until[i]``. Ends that
    come before the next chunk are left out, as they have no influence there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _whole_chunks(batches):
            sizes = np.diff(np.append(batch.column(3).offsets.to_numpy()[rows], batch.column(3).offsets[-1].as_py()))
            owner, t, n = _distinct(np.repeat(np.arange(len(rows)), sizes), *(batch.column(i).flatten().to_numpy() for i in (3, 4)))
            begins = np.searchsorted(owner, np.arange(len(rows)))
            chunk = batch.column(1).to_numpy()[rows][owner]
            runs = _Runs(t, chunk, begins, rules)
            stops = np.append(begins[1:], len(t))
            until = t[runs.last_starts()] + rules.cap
            until[until <= (chunk + 1) * runs.width] = 0
            # In a chunk without a gap, every second that can end the session carried in is a step.
            one_run = runs.run[begins] == runs.run[stops - 1]
            step = np.repeat(one_run, stops - begins)
            early = t - chunk * runs.width < rules.cap
            step[1:] &= early[:-1]
            step[begins] = one_run
            upto = t.copy()
            # In others, only the last run matters, whatever is carried in.
            final = runs.heads[runs.run[stops - 1]][~one_run]
            step[final] = True
            upto[final] = (chunk[final] + 1) * runs.width + rules.cap
            at = np.flatnonzero(step)
            same = (until[at[1:]] == until[at[:-1]]) & (np.searchsorted(begins, at[1:], "right") == np.searchsorted(begins, at[:-1], "right"))
            at = at[~np.append(same, False)]
            bounds = pa.array(np.searchsorted(at, np.append(begins, len(t))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(chunk[begins]), pa.array(t[begins]), pa.array(t[stops - 1]),
                 pa.ListArray.from_arrays(bounds, pa.array(upto[at])), pa.ListArray.from_arrays(bounds, pa.array(until[at])),
                 *_lists(begins, t, n)], names)

    return run


def _carried(rules: SessionRules, names: list[str]):
    """Per chunk but a user's first, the last second before it, and when the session carried in ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, before, end = None, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            first, last = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            upto, until = (batch.column(i).flatten().to_numpy() for i in (4, 5))
            bounds = (batch.column(4).offsets.to_numpy() - batch.column(4).offsets[0].as_py()).tolist()
            known = ~_changes(batch.column(0))
            known[0] = batch.column(0)[0].as_py() == user
            previous = np.append(before, last[:-1])
            joined = known & (first - previous < rules.gap)
            ends = np.zeros(len(batch), np.int64)

            def end_after(i: int) -> int:
                step = bounds[i] + int(np.searchsorted(upto[bounds[i]:bounds[i + 1]], ends[i]))
                return int(until[step]) if step < bounds[i + 1] else 0

            for i in np.flatnonzero(joined).tolist():
                ends[i] = end_after(i - 1) if i else end
            user, before, end = batch.column(0)[-1].as_py(), int(last[-1]), end_after(len(batch) - 1)
            at = pa.array(np.flatnonzero(known))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(previous[known]), pa.array(ends[known])], names)

    return run


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches whose lists in the given column hold about PART entries together, and more only in a single row."""
    for batch in batches:
        ends = batch.column(column).offsets.to_numpy()
        at = 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(ends, ends[at] + PART, "right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def _labelled(rules: SessionRules, names: list[str]):
    """The seconds of packed chunks with their gap and session start. ``before`` and ``ends`` tell what is carried into a chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, "seconds"):
            t, n = (batch.column(c).flatten() for c in ("seconds", "counts"))
            t = t.to_numpy()
            sizes = batch.column("seconds").value_lengths().to_numpy()
            begins = np.cumsum(sizes) - sizes
            chunk = np.repeat(batch.column(1).to_numpy(), sizes)
            before, ends = (batch.column(c).fill_null(0).to_numpy() for c in ("before", "ends"))
            previous = np.append(0, t[:-1])
            previous[begins] = before
            known = np.ones(len(t), bool)
            known[begins] = batch.column("before").is_valid().to_numpy(zero_copy_only=False)
            d = np.where(known, t - previous, 0)
            runs = _Runs(t, chunk, begins, rules)
            first = runs.heads.copy()
            carried_end = np.zeros(len(t), np.int64)
            carried_end[begins] = ends
            joined = begins[known[begins] & (d[begins] < rules.gap)]
            run_of = runs.run[joined]
            offset = np.maximum(carried_end[joined] - chunk[joined] * runs.width, 0)
            first[run_of] = np.minimum(np.searchsorted(runs.place, run_of * (runs.width + rules.cap) + offset), runs.ends[run_of])
            at = np.maximum.accumulate(np.where(runs.starts(first), np.arange(len(t)), 0))
            carried = np.arange(len(t)) < first[runs.run]
            start = np.where(carried, carried_end[runs.heads][runs.run] - rules.cap, t[at])
            users = batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), sizes)))
            yield pa.RecordBatch.from_arrays([users, pa.array(t), n, pa.array(previous, mask=~known), pa.array(d), pa.array(start)], names)

    return run


def sessionized_seconds(clicks: DataFrame, rules: SessionRules = DEFAULT_RULES,
                        key: str = "user_id", t: str = "t") -> DataFrame:
    """Distinct seconds per key: ``key, t, n, prev, d, start``.

    ``n`` counts the clicks in that second, ``prev`` is the key's previous distinct second, ``d`` is
    ``t - prev`` (0 for the first) and ``start`` the second in which the session began.
    """
    kind = f"`{key}` {clicks.schema[key].dataType.simpleString()}"
    lists = "seconds array<long>, counts array<long>"
    parts = clicks.select(key, F.col(t).cast("long")).mapInArrow(_collapsed(rules, [key, "chunk", "t", "seconds", "counts"]), f"{kind}, chunk long, t long, {lists}")

    # User ids often begin alike, so a hash that comes first saves most comparisons of whole ids. Parts of
    # a chunk that follow each other in time need no further sorting.
    ordered = parts.repartition(key, "chunk").withColumn("_place", F.xxhash64(key, "chunk")).sortWithinPartitions("_place", key, "chunk", "t").select(parts.columns)
    steps = [key, "chunk", "first", "last", "upto", "until"]
    summary = f"{kind}, chunk long, first long, last long, upto array<long>, until array<long>"
    # Both uses below read whole rows, so they share this shuffle and all that comes before it.
    packed = ordered.mapInArrow(_packed(rules, [*steps, "seconds", "counts"]), f"{summary}, {lists}").repartition(key, "chunk")

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.select(steps) for batch in batches)

    chunks = packed.mapInArrow(summaries, summary).repartition(key).sortWithinPartitions(key, "chunk")
    notes = chunks.mapInArrow(_carried(rules, [key, "chunk", "before", "ends"]), f"{kind}, chunk long, before long, ends long")
    return packed.join(notes, [key, "chunk"], "left").mapInArrow(_labelled(rules, [key, t, "n", "prev", "d", "start"]), f"{kind}, `{t}` long, n long, prev long, d long, start long")


def expand_clicks(seconds: DataFrame) -> DataFrame:
    """One row per original click of each distinct second.

    Of ``n`` identical clicks the first keeps the gap ``d`` and the previous
    time; the others follow it at zero distance.  ``k`` is 1..n.
    """
    out = seconds.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return (out.withColumn("ts_diff", F.when(F.col("k") == 1, F.col("d")).otherwise(F.lit(0)).cast("long"))
            .withColumn("lag_t", F.when(F.col("k") == 1, F.col("prev")).otherwise(F.col("t"))))


def session_columns(df: DataFrame, rules: SessionRules = DEFAULT_RULES, key: str = "user_id",
                    zone: str = "Z") -> DataFrame:
    """Add ``session_key``, ``session_id`` and ``session_start`` from ``start``."""
    return (df.withColumn("session_key", session_key(F.col("start"), F.col(key), zone))
            .withColumn("session_id", session_id(F.col("start"), F.col(key), zone))
            .withColumn("session_start", seconds_to_timestamp(F.col("start"))))
