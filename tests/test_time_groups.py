"""Time groups on hand-made trajectories, and regions built from them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from roadtrace.operators import trajectory as T

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = "traj_id string, timestamp timestamp, latitude double, longitude double"


def trajectory(name: str, gaps: list[int], lat: float = 1.0) -> list[tuple]:
    t, out = T0, [(name, T0, lat, 0.0)]
    for i, g in enumerate(gaps):
        t = t + dt.timedelta(seconds=g)
        out.append((name, t, lat, 0.0001 * (i + 1)))
    return out


CASES = {
    "a": (trajectory("a", [20] * 15), [7, 7, 2]),
    "b": (trajectory("b", [45] * 20, lat=-1.0), [3] * 7),
    "c": (trajectory("c", [25] * 22), [5, 5, 5, 5, 3]),
    "d": (trajectory("d", [4] * 25), [26]),
    "e": (trajectory("e", [130, 30, 30, 90, 200]), [1, 3, 1, 1]),
    "lone": (trajectory("lone", []), [1]),
}


def group_sizes(rows) -> dict[str, list[int]]:
    out: dict[str, dict[int, int]] = {}
    for r in rows:
        out.setdefault(r["traj_id"], {}).setdefault(r["time_group"], 0)
        out[r["traj_id"]][r["time_group"]] += 1
    return {k: [v[g] for g in sorted(v)] for k, v in out.items()}


def test_time_groups_on_hand_made_trajectories(spark):
    rows = [r for pts, _ in CASES.values() for r in pts]
    random.Random(5).shuffle(rows)
    got = group_sizes(T.time_groups(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == {k: sizes for k, (_, sizes) in CASES.items()}


def test_time_groups_across_hour_buckets(spark):
    # 16 points 20 s apart starting just before an hour boundary, split at small buckets.
    start = dt.datetime(2026, 3, 1, 12, 58, 0)
    rows = [("a", start + dt.timedelta(seconds=20 * i), 0.0, 0.0) for i in range(16)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = group_sizes(T.time_groups(df, bucket_seconds=60).collect())
    assert got == {"a": [7, 7, 2]}


def test_repeated_timestamps_stay_in_one_group(spark):
    rows = [("r", T0, 0.0, 0.0), ("r", T0, 0.0, 0.0), ("r", T0, 0.0, 0.001),
            ("r", T0 + dt.timedelta(seconds=121), 0.0, 0.0)]
    got = group_sizes(T.time_groups(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == {"r": [3, 1]}


@pytest.mark.parametrize("bucket_seconds", [120, 600, 3600])
def test_long_trip_without_a_gap_equals_a_plain_loop(spark, bucket_seconds):
    rng = random.Random(6)
    seconds = {"long": [], "sparse": []}
    for name, gaps in (("long", (1, 1, 3, 10, 60)), ("sparse", (5, 110, 120, 121, 4000))):
        t = 0
        for _ in range(4000):
            seconds[name].append(t)
            t += rng.choice(gaps)
    rows, expected = [], {}
    for name, times in seconds.items():
        start, group = None, -1
        for t in times:
            if start is None or t - start > 120:
                start, group = t, group + 1
            expected[name, T0 + dt.timedelta(seconds=t)] = group
            rows.append((name, T0 + dt.timedelta(seconds=t), 0.0, 0.0))
    rng.shuffle(rows)
    found = T.time_groups(spark.createDataFrame(rows, SCHEMA), bucket_seconds=bucket_seconds)
    assert {(r.traj_id, r.timestamp): r.time_group for r in found.collect()} == expected


def test_empty_input(spark):
    assert T.time_groups(spark.createDataFrame([], SCHEMA)).count() == 0


# Ten box centres (longitude, latitude): four in the west, six in the east.
CENTRES = [(0.7, 1.2), (1.1, 0.4), (1.6, 1.9), (0.9, 2.3), (19.2, 5.1), (20.4, 4.4), (20.9, 6.0), (21.3, 5.2),
           (19.8, 6.6), (20.1, 3.9)]
