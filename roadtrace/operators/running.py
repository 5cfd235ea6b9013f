"""The running quartile estimate per edge: order-dependent, yet folded by many tasks.

Points are sorted by edge and arrival over all partitions, so an edge with very
many points spans several of them. A task knows the estimate at the start of
every edge but the first one in its partition, which may have begun in an
earlier partition. For that one it works out where each possible estimate would
end: after the fourth speed a quartile is one of 18,001 values (0.00 to 180.00
km/h), and a few dozen speeds bring nearly all of them together. A second, small
pass then puts the parts of each edge together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .trajectory import MAX_POINT_SPEED_KMH

EDGE_KEY = ("u", "v", "k")
QUARTILES = (0.25, 0.5, 0.75)
# The order in which an edge's points count.
ARRIVAL = ("traj_id", "timestamp", "latitude", "longitude", "speed")
# Below this many different outcomes, plain numbers are faster than arrays.
FEW_OUTCOMES = 8
_PART_SCHEMA = ("u long, v long, k int, part int, turn long, known int, q array<double>, "
                "head array<double>, starts array<array<double>>, ends array<array<double>>")
HISTORY_SCHEMA = "u long, v long, k int, turn long, known int, q1 double, q2 double, q3 double"


def _round_even(x: float, digits: int) -> float:
    """``rint(x * 10^digits) / 10^digits``: Python's ``round`` on a float ties to even."""
    scale = 10.0 ** digits
    return round(x * scale) / scale


def _moved(q: float, s: float, p: float) -> float:
    lo, hi = (q, s) if q <= s else (s, q)
    return _round_even(lo + p * (hi - lo), 2)


class Estimate:
    """Three running quartiles and how many speeds they have seen (4 stands for more, too).

    Speeds 1-3 are stored raw; at the 4th the true quartiles of the four are
    rounded half-even to integers; each later speed ``s`` moves each quartile
    ``q`` to ``round2(lo + p * (hi - lo))`` with ``lo, hi = min, max(q, s)``.
    """

    def __init__(self, known: int = 0, q: tuple | list = (None, None, None)):
        self.known, self.q = known, list(q)

    def add(self, s: float) -> None:
        if self.known < 3:
            self.q[self.known] = s
        elif self.known == 3:
            self.q = [_round_even(float(x), 0) for x in np.quantile([*self.q, s], QUARTILES)]
        else:
            self.q = [_moved(q, s, p) for q, p in zip(self.q, QUARTILES)]
        self.known = min(self.known + 1, 4)

    def fields(self) -> tuple:
        return self.known, self.q, None, None, None


class Outcomes:
    """Speeds folded without knowing the estimate before them.

    The first four are kept, as they may still be among the edge's first; for
    the others, every possible estimate's outcome is followed.
    """

    def __init__(self):
        self.head: list[float] = []
        levels = np.arange(round(MAX_POINT_SPEED_KMH * 100) + 1) / 100
        self.starts = [levels] * 3
        self.ends = [levels] * 3

    def add(self, s: float) -> None:
        if not 0 <= s <= MAX_POINT_SPEED_KMH:
            raise ValueError(f"point speeds lie between 0 and {MAX_POINT_SPEED_KMH} km/h, not {s}")
        if len(self.head) < 4:
            self.head.append(s)
            return
        for i, p in enumerate(QUARTILES):
            q = self.ends[i]
            if len(q) <= FEW_OUTCOMES:
                self.ends[i] = [_moved(x, s, p) for x in q]
                continue
            lo = np.minimum(q, s)
            q = np.rint((lo + p * (np.maximum(q, s) - lo)) * 100) / 100
            first = np.r_[True, q[1:] != q[:-1]]
            self.starts[i], self.ends[i] = self.starts[i][first], q[first]

    def fields(self) -> tuple:
        return 0, None, self.head, [list(s) for s in self.starts], [list(e) for e in self.ends]


def _after(before: Estimate, head: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Estimate:
    """The estimate after a part that was folded without knowing the one before it."""
    now = Estimate(before.known, before.q)
    for s in head:
        now.add(float(s))
    if len(head) == 4:
        now.q = [float(e[np.searchsorted(s, q, "right") - 1]) for q, s, e in zip(now.q, starts, ends)]
    return now


def _frames(rows: Iterator[tuple], schema: str, size: int = 5000) -> Iterator[pd.DataFrame]:
    columns, held = [c.split()[0] for c in schema.split(", ")], []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def _fold_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per edge and turn in this partition: the estimate after it, or for the first edge the outcomes."""
    part = TaskContext.get().partitionId()

    def rows():
        edge = now = run = None
        for pdf in batches:
            for u, v, k, turn, speed, known, q in zip(*(pdf[c].tolist() for c in (*EDGE_KEY, "turn", "speed", "known", "q"))):
                if turn != now or (u, v, k) != edge:
                    if edge is not None:
                        yield (*edge, part, now, *run.fields())
                    if (u, v, k) != edge:
                        run = Outcomes() if edge is None else Estimate()
                    edge, now = (u, v, k), turn
                if known:  # an estimate from before comes first
                    run = Estimate(known, q)
                else:
                    run.add(speed)
        if edge is not None:
            yield (*edge, part, now, *run.fields())

    yield from _frames(rows(), _PART_SCHEMA)


def _join_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The estimate of each edge after each turn from its parts in order."""
    def rows():
        edge = turn = part = None
        before, now = Estimate(), Estimate()
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                same = (r.u, r.v, r.k) == edge
                if edge is not None and not (same and r.turn == turn):
                    yield (*edge, turn, now.known, *now.q)
                if not same:
                    now = Estimate()
                if not same or r.part != part:
                    before = now
                edge, turn, part = (r.u, r.v, r.k), r.turn, r.part
                now = Estimate(r.known, r.q) if r.known else _after(before, r.head, r.starts, r.ends)
        if edge is not None:
            yield (*edge, turn, now.known, *now.q)

    yield from _frames(rows(), HISTORY_SCHEMA)


def running_history(points: DataFrame, before: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """``u, v, k, turn, known, q1, q2, q3``: each edge's estimate after every turn that brought it a speed.

    ``points`` has a ``turn`` from 1, which counts before the other columns of
    the arrival order. ``before`` (``u, v, k, known, q``) holds estimates to go
    on from; they return unchanged as turn 0. Null speeds are left out, and
    points that repeat are interchangeable.
    """
    n = partitions or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*EDGE_KEY, "turn", *ARRIVAL]
    rows = points.where("speed is not null").select(
        *order, F.lit(0).alias("known"), F.lit(None).cast("array<double>").alias("q"))
    if before is not None:
        rows = rows.unionByName(before.where("known > 0").select(
            *EDGE_KEY, F.lit(0).cast("long").alias("turn"), "known", "q"), allowMissingColumns=True)
    parts = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .select(*EDGE_KEY, "turn", "speed", "known", "q").mapInPandas(_fold_parts, _PART_SCHEMA))
    return (parts.repartition(n, *EDGE_KEY).sortWithinPartitions(*EDGE_KEY, "part", "turn")
            .mapInPandas(_join_parts, HISTORY_SCHEMA))


def running_estimates(points: DataFrame, partitions: int | None = None) -> DataFrame:
    """``u, v, k, q1, q2, q3``: the estimate of each edge that has a speed, over all points at once."""
    at_once = points.withColumn("turn", F.lit(1).cast("long"))
    return running_history(at_once, partitions=partitions).drop("turn", "known")
