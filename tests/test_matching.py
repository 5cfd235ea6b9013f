"""Map matching against a brute-force search, far points, cut-offs and empty networks."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from roadtrace.operators import matching as M

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
EDGE_SCHEMA = "u long, v long, k int, u_lat double, u_lon double, v_lat double, v_lon double"
POINT_SCHEMA = "traj_id string, timestamp timestamp, latitude double, longitude double"


def brute_force(p, edges):
    """Nearest edge by the same local-plane rule, over every edge (plain Python)."""
    lat, lon = p
    kx = 111195.08 * math.cos(math.radians(lat))
    best = None
    for u, v, k, ulat, ulon, vlat, vlon in edges:
        (alat, alon), (blat, blon) = ((vlat, vlon), (ulat, ulon)) if u > v else ((ulat, ulon), (vlat, vlon))
        ax, ay = (alon - lon) * kx, (alat - lat) * 111195.08
        bx, by = (blon - lon) * kx, (blat - lat) * 111195.08
        dx, dy = bx - ax, by - ay
        l2 = dx * dx + dy * dy
        t = -(ax * dx + ay * dy) / l2 if l2 > 0 else 0.0
        t = min(max(t, 0.0), 1.0)
        d = math.hypot(ax + t * dx, ay + t * dy)
        cand = (round(d * 1000), u, v, k, d)
        best = cand if best is None or cand[:4] < best[:4] else best
    return best


def grid(n=6, step=0.002, lat0=-34.6, lon0=-58.5):
    """A small street grid with two-way streets, one diagonal and one repeated node pair."""
    def nid(r, c):
        return 1000 + r * n + c

    edges = []
    for r in range(n):
        for c in range(n):
            for dr, dc in ((0, 1), (1, 0)):
                if r + dr < n and c + dc < n:
                    a, b = nid(r, c), nid(r + dr, c + dc)
                    pa = (lat0 + r * step, lon0 + c * step)
                    pb = (lat0 + (r + dr) * step, lon0 + (c + dc) * step)
                    edges.append((a, b, 0, *pa, *pb))
                    edges.append((b, a, 0, *pb, *pa))
    edges.append((nid(0, 0), nid(n - 1, n - 1), 0, lat0, lon0, lat0 + (n - 1) * step, lon0 + (n - 1) * step))
    edges.append((nid(0, 0), nid(0, 1), 1, lat0, lon0, lat0, lon0 + step))
    return edges


def test_grid_matching_equals_brute_force_far_points_included(spark):
    edges = grid()
    rnd = random.Random(11)
    pts = [(-34.6 + rnd.uniform(-0.003, 0.013), -58.5 + rnd.uniform(-0.003, 0.013)) for _ in range(300)]
    # Far points: kilometres away, another continent, and the origin.
    pts += [(-34.7, -58.5), (-34.6, -58.0), (-58.5, -34.6), (0.0, 0.0), (-34.6, -58.5)]
    pts += pts[:20]  # repeated fixes
    rows = [(f"t{i % 7}", T0 + dt.timedelta(seconds=i), la, lo) for i, (la, lo) in enumerate(pts)]
    got = M.nearest_edge(spark.createDataFrame(rows, POINT_SCHEMA),
                         spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = brute_force((r["latitude"], r["longitude"]), edges)
        assert (r["u"], r["v"], r["k"]) == want[1:4]
        assert r["dist_km"] == pytest.approx(want[4] / 1000, rel=1e-12)


def test_long_edges_take_only_the_cells_along_them(spark):
    edges = [(1, 2, 0, -34.0, -58.0, -33.0, -57.0), (3, 4, 0, -34.0, -57.0, -33.0, -57.001), (5, 6, 0, -33.5, -58.0, -33.5, -57.0),
             (7, 8, 0, -33.9, -57.2, -33.9, -57.2)]
    table = spark.createDataFrame(edges, EDGE_SCHEMA)
    cells = {r.u: r["count"] for r in M._edge_cells(table, M.DEFAULT_RADIUS_M, M.DEFAULT_CELL_DEG).groupBy("u").count().collect()}
    assert cells[1] < 3000 and cells[3] < 2000 and cells[5] < 2000 and cells[7] < 10
    rnd = random.Random(4)
    pts = [(-34 + t + rnd.gauss(0, 4e-4), -58 + t + rnd.gauss(0, 4e-4)) for t in (rnd.random() for _ in range(300))]
    pts += [(rnd.uniform(-34.1, -32.9), rnd.uniform(-58.1, -56.9)) for _ in range(50)]
    got = M.nearest_edge(spark.createDataFrame([(str(i), T0, *p) for i, p in enumerate(pts)], POINT_SCHEMA), table)
    assert {r.traj_id: (r.u, r.v, r.k) for r in got.collect()} == {str(i): brute_force(p, edges)[1:4] for i, p in enumerate(pts)}


def test_far_points_meet_only_segments_around_their_nearest_one(spark, monkeypatch):
    """A long chain of streets: points 0.5 to 50 km off it match exactly, each against a part of it."""
    chain = [(i, i + 1, 0, -34.6, -60 + i * 0.02, -34.6 + 0.004 * (i % 2), -60 + (i + 1) * 0.02)
             for i in range(400)]
    rnd = random.Random(3)
    pts = [(-34.6 + rnd.choice((-1, 1)) * 10 ** rnd.uniform(-2.3, -0.35), -60 + rnd.uniform(0, 8))
           for _ in range(200)]
    candidates = []
    best = M._best

    def counted(coords, cells, cell_deg=None, on=("cell",)):
        candidates.append(coords.join(cells, list(on)).count())
        return best(coords, cells, cell_deg, on)

    monkeypatch.setattr(M, "_best", counted)
    points = spark.createDataFrame([(str(i), T0, *p) for i, p in enumerate(pts)], POINT_SCHEMA)
    got = {r.traj_id: (r.u, r.v, r.k) for r in
           M.nearest_edge(points, spark.createDataFrame(chain, EDGE_SCHEMA)).collect()}
    assert got == {str(i): brute_force(p, chain)[1:4] for i, p in enumerate(pts)}
    assert 0 < sum(candidates) < len(pts) * len(chain) / 4


def test_twin_edges_resolve_to_the_smallest_key(spark):
    edges = [(2, 1, 0, 0.0, 0.001, 0.0, 0.0), (1, 2, 0, 0.0, 0.0, 0.0, 0.001), (1, 2, 1, 0.0, 0.0, 0.0, 0.001)]
    rows = [("t", T0, 0.0001, 0.0005)]
    r = M.nearest_edge(spark.createDataFrame(rows, POINT_SCHEMA),
                       spark.createDataFrame(edges, EDGE_SCHEMA)).first()
    assert (r["u"], r["v"], r["k"]) == (1, 2, 0)


def test_cut_off_keeps_far_points_unmatched(spark):
    edges = [(1, 2, 0, 0.0, 0.0, 0.0, 0.001)]
    d50 = 50.0 / 111195.08
    rows = [("t", T0, d50, 0.0005), ("t", T0, d50 * 1.001, 0.0005), ("t", T0, 0.0, 0.0005)]
    got = M.nearest_edge(spark.createDataFrame(rows, POINT_SCHEMA),
                         spark.createDataFrame(edges, EDGE_SCHEMA), max_dist_m=50.0).collect()
    by_lat = {r["latitude"]: r for r in got}
    assert len(got) == 3
    assert by_lat[d50]["u"] == 1
    assert by_lat[d50 * 1.001]["u"] is None and by_lat[d50 * 1.001]["dist_km"] is None
    assert by_lat[0.0]["dist_km"] == pytest.approx(0.0, abs=1e-12)


def test_no_edges_gives_no_rows(spark):
    rows = [("t", T0, 0.0, 0.0)]
    empty = spark.createDataFrame([], EDGE_SCHEMA)
    assert M.nearest_edge(spark.createDataFrame(rows, POINT_SCHEMA), empty).count() == 0
    within = M.nearest_edge(spark.createDataFrame(rows, POINT_SCHEMA), empty, max_dist_m=50.0).collect()
    assert len(within) == 1 and within[0]["u"] is None


def test_result_does_not_depend_on_partitioning(spark):
    edges = spark.createDataFrame(grid(), EDGE_SCHEMA)
    rnd = random.Random(2)
    rows = [(f"t{i % 5}", T0 + dt.timedelta(seconds=i), -34.6 + rnd.uniform(0, 0.01),
             -58.5 + rnd.uniform(0, 0.01)) for i in range(200)]
    pts = spark.createDataFrame(rows, POINT_SCHEMA)
    a = sorted(tuple(r) for r in M.nearest_edge(pts, edges).collect())
    b = sorted(tuple(r) for r in M.nearest_edge(pts.repartition(13), edges.repartition(3)).collect())
    assert a == b


def test_matching_plan_has_no_cartesian_product_or_python(spark):
    edges = spark.createDataFrame(grid(), EDGE_SCHEMA)
    pts = spark.createDataFrame([("t", T0, -34.6, -58.5)], POINT_SCHEMA)
    plan = M.match_rows(pts, edges, max_dist_m=50.0)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_far_points_do_not_meet_the_whole_network(spark, monkeypatch):
    """Points on other continents are compared with a few edges of a wide network, and match exactly."""
    edges = grid(n=30, step=0.01)
    rnd = random.Random(8)
    pts = [(0.0, 0.0), (-58.5, -34.6)] + [(rnd.uniform(-80, 80), rnd.uniform(-170, 170)) for _ in range(60)]
    compared = []
    best = M._best

    def counted(coords, cells, cell_deg=None, on=("cell",)):
        compared.append(coords.join(cells, list(on)).count())
        return best(coords, cells, cell_deg, on)

    monkeypatch.setattr(M, "_best", counted)
    points = spark.createDataFrame([(str(i), T0, *p) for i, p in enumerate(pts)], POINT_SCHEMA)
    got = M.nearest_edge(points, spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert {r.traj_id: (r.u, r.v, r.k) for r in got} == {str(i): brute_force(p, edges)[1:4] for i, p in enumerate(pts)}
    assert 0 < sum(compared) < len(pts) * len(edges) / 20
