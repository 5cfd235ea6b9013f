"""Incremental edge state: order of uploads, replays and restarts do not change the result."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from roadtrace.operators import matching
from roadtrace.operators.running import running_history
from roadtrace.plans.context import Context


@pytest.mark.parametrize("cuts", [(), (1,), (2, 3), (4,), (1, 2, 3, 4, 5)])
@pytest.mark.parametrize("partitions", [1, 7])
def test_estimate_does_not_depend_on_how_speeds_are_split(spark, cuts, partitions):
    speeds = [10.0, 20.0, 30.0, 40.0, 50.0, 10.0]
    before = None
    for start, end in zip((0, *cuts), (*cuts, len(speeds))):
        rows = [(1, 2, 0, 1, "t", i, 0.0, 0.0, speeds[i]) for i in range(start, end)] + [(0, 0, 0, 1, "t", start, 0.0, 0.0, 5.0)]
        points = spark.createDataFrame(rows, "u long, v long, k int, turn long, traj_id string, timestamp int, "
                                             "latitude double, longitude double, speed double")
        now = {r.turn: r for r in running_history(points, before, partitions).where("u = 1").collect()}
        assert before is None or now[0].known == min(start, 4)
        last = now[max(now)]
        before = spark.createDataFrame([(1, 2, 0, last.known, [last.q1, last.q2, last.q3])],
                                       "u long, v long, k int, known int, q array<double>")
    assert (last.q1, last.q2, last.q3) == (14, 23.75, 36.62)
