"""Jobs without reference SQL, checked by round trips, brute force or known values."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from roadtrace import session
from roadtrace.functions.geo import utm_xy
from roadtrace.operators import edges as E
from roadtrace.operators import evaluation as V
from roadtrace.plans import context, edge_jobs, network_jobs
from roadtrace.plans.context import Context

from .conftest import assert_same_rows, data_dir

SMALL = "sf0.001"


def test_export_parses_back_to_the_edge_table(spark):
    d = data_dir(SMALL)
    text = edge_jobs.export_edge_results(spark, d)
    assert all(t == "string" for _, t in text.dtypes)
    parsed = V.parse_saved_results(text.withColumn("run_id", F.lit("x"))).drop("run_id")
    md = edge_jobs.edge_metadata(spark, d)
    assert_same_rows(parsed.select(*md.columns).toPandas(), md.toPandas())
    sample = text.filter(F.col("uv_vu").contains("None")).select("uv_vu").first()
    if sample is not None:
        assert sample["uv_vu"].startswith("(") and sample["uv_vu"].endswith(")")


def test_running_quartiles_of_a_busy_edge_are_split_over_tasks(spark):
    rng = random.Random(3)
    rows = [(5 if i < 2900 else i // 3, 1, 0, str(i % 50), dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i), 0.0, 0.0,
             round(rng.uniform(0, 180), 3)) for i in range(3000)]
    m = spark.createDataFrame(rows, "u long, v long, k int, traj_id string, timestamp timestamp, "
                                    "latitude double, longitude double, speed double")
    want = {}
    for r in sorted(m.collect(), key=lambda r: (r.u, r.traj_id, r.timestamp)):
        want.setdefault(r.u, []).append(r.speed)
    for parts in (1, 7, 300):
        got = {r.u: (r.q1, r.q2, r.q3) for r in E.running_quartiles(m, parts).collect()}
        assert got == {u: E.running_quartiles_fold(s) for u, s in want.items()}


def test_running_quartiles_equal_a_plain_fold(spark):
    m = Context(spark, data_dir(SMALL)).matched()
    got = {(r["u"], r["v"], r["k"]): (r["q1"], r["q2"], r["q3"])
           for r in E.running_quartiles(m).collect()}
    rows = m.filter("speed IS NOT NULL").select("u", "v", "k", "traj_id", "timestamp", "latitude",
                                                 "longitude", "speed").collect()
    by_edge = {}
    for r in sorted(rows, key=lambda r: (r["u"], r["v"], r["k"], r["traj_id"], r["timestamp"],
                                         r["latitude"], r["longitude"], r["speed"])):
        by_edge.setdefault((r["u"], r["v"], r["k"]), []).append(r["speed"])
    assert set(got) == {(r["u"], r["v"], r["k"]) for r in m.select("u", "v", "k").distinct().collect()}
    for key, speeds in by_edge.items():
        assert got[key] == E.running_quartiles_fold(speeds)


def test_approx_quartiles_stay_near_the_exact_rank(spark):
    m = Context(spark, data_dir(SMALL)).matched()
    approx = {(r["u"], r["v"], r["k"]): r for r in edge_jobs.edge_quartiles_approx(spark, data_dir(SMALL)).collect()}
    speeds = {}
    for r in m.filter("speed IS NOT NULL").select("u", "v", "k", "speed").collect():
        speeds.setdefault((r["u"], r["v"], r["k"]), []).append(r["speed"])
    for key, vals in speeds.items():
        vals.sort()
        n = len(vals)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            q = approx[key][name]
            ranks = [i for i, x in enumerate(vals) if x == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= max(1.0, 0.01 * n)


def test_utm_known_values(spark):
    df = spark.createDataFrame([(45.0, 3.0), (0.0, 3.0), (-34.6, -57.0)], "lat double, lon double")
    got = [tuple(r) for r in df.select(*utm_xy(F.col("lat"), F.col("lon"), 31, False)).collect()]
    # On the central meridian: easting 500 km; northing 0.9996 times the meridian arc.
    assert got[0][0] == pytest.approx(500000.0, abs=1e-6)
    assert got[0][1] == pytest.approx(4982950.400, abs=1e-3)
    assert got[1] == pytest.approx((500000.0, 0.0), abs=1e-6)
    south = df.select(*utm_xy(F.col("lat"), F.col("lon"), 21, True)).collect()[2]
    assert south[0] == pytest.approx(500000.0, abs=1e-6) and 6_100_000 < south[1] < 6_200_000


def test_project_utm_zone_and_rows(spark):
    d = data_dir(SMALL)
    out = network_jobs.project_utm(spark, d)
    pts = Context(spark, d).points().count()
    kinds = {r["kind"]: r["count"] for r in out.groupBy("kind").count().collect()}
    assert kinds["point"] == pts
    assert out.filter("x IS NULL OR y IS NULL").count() == 0


def haversine_m(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (*a, *b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371009 * math.asin(min(1.0, math.sqrt(h)))


def test_standardizing_does_not_sort_the_pings(spark):
    """Rows are written as they come; a folder per status would need each task's rows sorted."""
    points = Context(spark, data_dir(SMALL), reuse=False).points()
    assert points.count() > 0 and not [f for f in points.inputFiles() if "status=" in f]


def test_matching_in_shares_gives_the_same_points_and_leaves_no_other_files(spark, monkeypatch):
    """Trajectories matched in several shares give the rows of one run; looked-up rows and shuffle files go."""
    def matched():
        ctx = context.Context(spark, data_dir("sf0.001"), reuse=False)
        points = ctx.matched()
        return sorted(points.collect(), key=str), points.inputFiles()

    whole, _ = matched()
    shares, match = [], context.matching.match_points
    monkeypatch.setattr(context, "SHARE_POINTS", len(whole) // 3)
    monkeypatch.setattr(context.matching, "match_points", lambda *a, **kw: (shares.append(kw["work_dir"]), match(*a, **kw))[1])
    shared, files = matched()
    assert shared == whole
    assert len(set(shares)) == context.MOST_SHARES
    assert os.listdir(os.path.dirname(os.path.dirname(files[0].removeprefix("file://")))) == ["matched"]


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    before, setting = files(), spark.conf.get(session.SHUFFLE_CLEANUP_SETTING)
    written = session.write_table(spark.range(1000).repartition(4, "id"), str(tmp_path / "numbers"))
    # Files are deleted in the background.
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert written.count() == 1000
    assert spark.conf.get(session.SHUFFLE_CLEANUP_SETTING) == setting
