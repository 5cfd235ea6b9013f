"""Hand-worked cases for distances, speeds, quartiles and the inference rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtrace.functions.geo import (great_circle_km, parse_pair, round_half_even,
                                     segment_distance_m)
from roadtrace.operators import edges as E
from roadtrace.operators import evaluation as V
from roadtrace.operators import trajectory as T

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def one(spark, expr, schema="x double"):
    return spark.createDataFrame([(0.0,)], schema).select(expr.alias("r")).first()["r"]


def test_one_millidegree_north_is_111_metres(spark):
    km = one(spark, great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.001), F.lit(0.0)))
    assert km == pytest.approx(0.111195084, abs=1e-9)


def test_speed_over_ten_seconds_and_cap(spark):
    rows = [("a", T0, 0.0, 0.0), ("a", T0 + dt.timedelta(seconds=10), 0.001, 0.0),
            ("b", T0, 0.0, 0.0), ("b", T0 + dt.timedelta(seconds=1), 0.001, 0.0)]
    pts = spark.createDataFrame(rows, "traj_id string, timestamp timestamp, latitude double, longitude double")
    got = {(r["traj_id"], r["timestamp"]): r["speed"] for r in T.point_speed(pts).collect()}
    assert got[("a", T0)] == pytest.approx(40.0302, abs=1e-4)
    # The last point repeats the previous point's speed.
    assert got[("a", T0 + dt.timedelta(seconds=10))] == got[("a", T0)]
    assert got[("b", T0)] == 180.0


def test_lone_point_and_standing_still(spark):
    rows = [("a", T0, 1.0, 1.0), ("b", T0, 2.0, 2.0), ("b", T0, 2.0, 2.0),
            ("c", T0, 3.0, 3.0), ("c", T0, 3.0, 3.001)]
    pts = spark.createDataFrame(rows, "traj_id string, timestamp timestamp, latitude double, longitude double")
    got = sorted((r["traj_id"], r["speed"]) for r in T.point_speed(pts).collect())
    assert got[0] == ("a", None)
    # Zero seconds without movement gives no speed; with movement the cap.
    assert [s for t, s in got if t == "b"] == [None, None]
    assert [s for t, s in got if t == "c"] == [180.0, 180.0]


def test_round_half_even_matches_numpy(spark):
    assert one(spark, round_half_even(F.lit(1.015), 2)) == 1.01
    assert one(spark, round_half_even(F.lit(0.125), 2)) == np.round(0.125, 2)
    assert one(spark, round_half_even(F.lit(2.5), 0)) == 2.0


def test_segment_distance(spark):
    # A point on the segment, beside its middle, and beyond an end.
    on = one(spark, segment_distance_m(F.lit(0.0), F.lit(0.0005), F.lit(0.0), F.lit(0.0),
                                       F.lit(0.0), F.lit(0.001)))
    beside = one(spark, segment_distance_m(F.lit(0.0001), F.lit(0.0005), F.lit(0.0), F.lit(0.0),
                                           F.lit(0.0), F.lit(0.001)))
    beyond = one(spark, segment_distance_m(F.lit(0.0), F.lit(0.002), F.lit(0.0), F.lit(0.0),
                                           F.lit(0.0), F.lit(0.001)))
    point = one(spark, segment_distance_m(F.lit(0.0), F.lit(0.001), F.lit(0.0), F.lit(0.0),
                                          F.lit(0.0), F.lit(0.0)))
    assert on == pytest.approx(0.0, abs=1e-9)
    assert beside == pytest.approx(11.119508, abs=1e-5)
    assert beyond == pytest.approx(111.19508, abs=1e-4)
    assert point == pytest.approx(111.19508, abs=1e-4)


def test_parse_pair(spark):
    df = spark.createDataFrame([("(3, None)",), ("(None, 7)",), ("(12, 4)",), ("junk",), (None,), ("(3, abc)",)],
                               "t string")
    got = [(r["p"]["first"], r["p"]["second"]) for r in df.select(parse_pair("t").alias("p")).collect()]
    assert got == [(3, None), (None, 7), (12, 4), (None, None), (None, None), (None, None)]


def test_exact_quartiles_do_not_depend_on_order(spark):
    rng = np.random.default_rng(17)
    speeds = np.round(rng.gamma(4.0, 9.0, 33), 2)
    rows = [(i, float(s)) for i in range(8) for s in rng.permutation(speeds)]
    got = E.exact_quartiles(spark.createDataFrame(rows, "g int, speed double"), ["g"], "speed").collect()
    assert len(got) == 8
    for r in got:
        assert (r["q1"], r["q2"], r["q3"]) == pytest.approx(tuple(np.quantile(speeds, [0.25, 0.5, 0.75])), abs=1e-12)


def test_exact_quartiles_match_numpy_with_repeats_and_nulls(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(30):
        n = int(rng.integers(1, 40))
        vals = np.round(rng.uniform(0, 130, n), 1)
        vals[: n // 3] = vals[0]
        rows += [(g, float(v)) for v in vals] + [(g, None)]
    df = spark.createDataFrame(rows, "g int, speed double")
    got = {r["g"]: (r["q1"], r["q2"], r["q3"]) for r in E.exact_quartiles(df, ["g"], "speed").collect()}
    for g in range(30):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.quantile(vals, [0.25, 0.5, 0.75])
        assert got[g] == pytest.approx(tuple(want), abs=1e-9)


def test_approx_quartiles_are_values_near_the_rank(spark):
    rows = [(0, float(v)) for v in range(1000)]
    df = spark.createDataFrame(rows, "g int, speed double")
    r = E.approx_quartiles(df, ["g"], "speed").first()
    for q, p in zip((r["q1"], r["q2"], r["q3"]), (0.25, 0.5, 0.75)):
        assert q == int(q) and abs(q - p * 999) <= max(1, 0.01 * 1000)


@pytest.mark.parametrize("n,want", [(1, (10, None, None)), (2, (10, 20, None)), (3, (10, 20, 30)),
                                    (4, (18, 25, 32)), (5, (26, 37.5, 45.5)), (6, (14, 23.75, 36.62))])
def test_running_quartiles(n, want):
    assert E.running_quartiles_fold([10, 20, 30, 40, 50, 10][:n]) == want


def test_running_quartiles_on_spark_follow_point_order(spark):
    rows = [("t", T0 + dt.timedelta(seconds=i), 0.0, 0.0, 1, 2, 0, float(s))
            for i, s in enumerate([10, 20, 30, 40, 50, 10])]
    m = spark.createDataFrame(rows, "traj_id string, timestamp timestamp, latitude double, "
                                    "longitude double, u long, v long, k int, speed double")
    r = E.running_quartiles(m).first()
    assert (r["q1"], r["q2"], r["q3"]) == (14.0, 23.75, 36.62)


ONEWAY_CASES = [
    # uv, vu, ratio rule, guarded rule, outlier rule (movement counts), strict rule
    (0, 0, None, None, False, True),
    (8, 0, None, True, True, True),
    (1, 3, True, False, False, False),
    (2, 20, True, True, True, False),
    (11, 20, False, False, False, False),
    (10, 60, True, True, False, False),
]


@pytest.mark.parametrize("uv,vu,ratio,guarded,outlier,strict", ONEWAY_CASES)
def test_oneway_rules(spark, uv, vu, ratio, guarded, outlier, strict):
    df = spark.createDataFrame([(uv or None, vu or None, uv, vu)], "a long, b long, ma long, mb long")
    r = df.select(E.oneway_ratio(F.col("a"), F.col("b")).alias("r"),
                  E.oneway_guarded(F.col("a"), F.col("b")).alias("g"),
                  E.oneway_outlier(F.col("ma"), F.col("mb")).alias("o"),
                  E.oneway_strict(F.col("a"), F.col("b")).alias("s")).first()
    assert (r["r"], r["g"], r["o"], r["s"]) == (ratio, guarded, outlier, strict)


@pytest.mark.parametrize("max_s,q3,want", [(47.3, 40.0, 50), (50.0, 45.0, 60), (80.0, 40.0, 50),
                                           (120.0, 100.0, 130), (55.0, None, 60), (55.0, 0.0, 60)])
def test_speed_limit(spark, max_s, q3, want):
    df = spark.createDataFrame([(max_s, q3)], "m double, q double")
    assert df.select(E.speed_limit(F.col("m"), F.col("q")).alias("x")).first()["x"] == want


@pytest.mark.parametrize("km,want", [(0.0, 1), (0.001, 1), (0.002, 2), (0.0041, 3)])
def test_lane_count(spark, km, want):
    df = spark.createDataFrame([(km,)], "d double")
    assert df.select(E.lane_count(F.col("d")).alias("x")).first()["x"] == want


def test_way_rollups(spark):
    rows = [(1, True, True), (1, False, None), (2, True, None), (2, None, True), (3, None, None)]
    df = spark.createDataFrame(rows, "osmid long, inf_oneway boolean, osm_oneway boolean")
    got = {r["osmid"]: (r["inf_oneway"], r["osm_oneway"]) for r in V.way_osm_oneway(df).collect()}
    assert got == {1: (False, True), 2: (True, True), 3: (False, None)}


def test_direction_votes(spark):
    rows = [
        ("t", T0, 0.0, 0.0, 0.50),
        ("t", T0 + dt.timedelta(seconds=10), 0.0, 0.1, 0.50),   # unchanged distance: uv
        ("t", T0 + dt.timedelta(seconds=20), 0.0, 0.2, 0.60),   # grew: vu
        ("t", T0 + dt.timedelta(seconds=140), 0.0, 0.3, 0.70),  # exactly 120 s later: no vote
        ("t", T0 + dt.timedelta(seconds=259), 0.0, 0.4, 0.10),  # 119 s later and shrank: uv
    ]
    m = spark.createDataFrame([(*r[:4], 1, 2, 0, r[4]) for r in rows],
                              "traj_id string, timestamp timestamp, latitude double, longitude double, "
                              "u long, v long, k int, v_d double")
    got = [r["vote"] for r in E.direction_votes(m).orderBy("timestamp").collect()]
    assert got == [None, "uv", "vu", None, "uv"]


def test_direction_votes_cross_time_buckets(spark):
    # A vote from a previous point in the hour before: the bucketed window still sees it.
    t = dt.datetime(2026, 3, 1, 12, 59, 30)
    rows = [("t", t, 0.0, 0.0, 1, 2, 0, 0.5), ("t", t + dt.timedelta(seconds=60), 0.0, 0.1, 1, 2, 0, 0.4)]
    m = spark.createDataFrame(rows, "traj_id string, timestamp timestamp, latitude double, "
                                    "longitude double, u long, v long, k int, v_d double")
    got = [r["vote"] for r in E.direction_votes(m).orderBy("timestamp").collect()]
    assert got == [None, "uv"]


def test_validate_coordinates_counts_and_strict_mode(spark):
    from roadtrace.operators import standardize as S
    rows = [(1, 10.0, 20.0), (1, None, 20.0), (1, float("nan"), 1.0), (1, 95.0, 0.0), (1, 0.0, 0.0),
            (None, 1.0, 200.0)]
    pings = spark.createDataFrame(rows, "upload_id long, rawlat double, rawlng double")
    got = {r["upload_id"]: tuple(r)[1:] for r in S.validate_coordinates(pings).collect()}
    assert got == {1: (5, 2, 2, 1, 1), None: (1, 0, 0, 1, 0)}
    with pytest.raises(ValueError):
        S.validate_coordinates(pings, strict=True)
    clean = spark.createDataFrame([(1, 1.0, 1.0)], "upload_id long, rawlat double, rawlng double")
    assert S.validate_coordinates(clean, strict=True).count() == 1


def test_preview_is_a_top_k(spark):
    from roadtrace.operators.ordering import preview
    df = spark.range(100).withColumnRenamed("id", "x")
    rows, n = preview(df, ["x"], 3)
    assert [r["x"] for r in rows.collect()] == [0, 1, 2] and n == 100
