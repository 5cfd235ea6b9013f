"""Map matching: each point's nearest directed edge, by a grid-partitioned join.

Catalyst has no nearest-neighbour join, and a distance predicate alone plans
a nested loop. Instead every edge, padded by a search radius ``r``, is
exploded into the grid cells along its way, each point is given its one cell, and the two are
equi-joined on the cell. Any edge within ``r`` of a point is then among its
candidates, so a winner closer than ``r`` is exact. Points whose winner lies
beyond ``r`` (or that have no candidate) descend a tree of ever smaller cells
of the network, in which only the cells that can hold their nearest edge are
followed.

Each cell holds the short array of segments within ``r`` of it, so
matching a point is an equi-join on its cell (broadcast when the grid fits
the broadcast budget) and a minimum over that array: no aggregation and no
shuffle of the points, and every row, repeats included, flows through as it
is. Directed twins and parallel edges share one segment (they tie on
distance, and the smallest key wins). Only the few points left after that
are deduplicated by coordinate for the far-point search.

Distances are measured in a local plane at the point (see
:func:`roadtrace.functions.geo.segment_distance_m`); ties to the millimetre go
to the smallest ``(u, v, k)``, so the twin edges of a two-way road resolve to
one. Limits: the local plane is not valid near the poles, and the grid does
not wrap across the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import (EARTH_RADIUS_KM, METRES_PER_DEGREE, great_circle_km, round_half_even,
                             segment_distance_degrees, segment_distance_m)
from ..session import broadcast_if_small, checkpointed, fits_broadcast, run_dir, write_table

DEFAULT_RADIUS_M = 50.0
DEFAULT_CELL_DEG = 0.002
DEFAULT_GROWTH = 8
# Highest |latitude| used when widening longitude pads, to keep the cosine positive.
MAX_PAD_LATITUDE = 89.0
# The search for far points halves its cells so many times per level, from the largest to the smallest size.
# Powers of two, so that smaller cells lie exactly within larger ones.
FAR_HALVINGS = 2
FAR_CELLS_DEG = [2.0 ** i for i in range(4, -9, -FAR_HALVINGS)]
# Metres by which bounds of distances may be off by rounding; more than the millimetre within which edges tie.
FAR_SLACK_M = 0.01


def lon_pad_deg(lat_lo: Column, lat_hi: Column, r_m: float) -> Column:
    """Degrees of longitude that cover ``r_m`` metres anywhere in a latitude band."""
    worst = F.least(F.greatest(F.abs(lat_lo), F.abs(lat_hi)), F.lit(MAX_PAD_LATITUDE))
    return F.lit(r_m) / (F.lit(METRES_PER_DEGREE) * F.cos(F.radians(worst)))


def cells_of_box(west: Column, south: Column, east: Column, north: Column,
                 cell_deg: float) -> Column:
    """Array of ``struct(x, y)`` grid cells covering a box."""
    x0, x1 = F.floor(west / cell_deg).cast("long"), F.floor(east / cell_deg).cast("long")
    y0, y1 = F.floor(south / cell_deg).cast("long"), F.floor(north / cell_deg).cast("long")
    return F.flatten(F.transform(
        F.sequence(x0, x1),
        lambda x: F.transform(F.sequence(y0, y1), lambda y: F.struct(x.alias("x"), y.alias("y")))))


def cells_of_segment(west: Column, south: Column, east: Column, north: Column, dlat: float, dlon: Column,
                     cell_deg: float) -> Column:
    """Array of ``struct(x, y)`` grid cells within ``dlat`` and ``dlon`` of the segment from a to b.

    For every row of cells, only the part of the segment that is near the row
    is covered; a long diagonal takes cells along its way, not its whole box.
    The given box bounds the result.
    """
    low, high = F.least("a_lat", "b_lat"), F.greatest("a_lat", "b_lat")

    def lon_at(lat: Column) -> Column:
        inside = F.least(F.greatest(lat, low), high)
        return F.col("a_lon") + (F.col("b_lon") - F.col("a_lon")) * (inside - F.col("a_lat")) / (F.col("b_lat") - F.col("a_lat"))

    def row(y: Column) -> Column:
        # A little is added, as the two ends are rounded.
        slack = 1e-9
        ends = F.when(high - low > slack, F.array(lon_at(y * cell_deg - dlat - slack), lon_at((y + 1) * cell_deg + dlat + slack))
                      ).otherwise(F.array("a_lon", "b_lon"))
        first = F.greatest(F.array_min(ends) - dlon - slack, west)
        last = F.least(F.array_max(ends) + dlon + slack, east)
        return F.transform(F.sequence(F.floor(first / cell_deg).cast("long"), F.floor(last / cell_deg).cast("long")),
                           lambda x: F.struct(x.alias("x"), y.alias("y")))

    return F.flatten(F.transform(F.sequence(F.floor(south / cell_deg).cast("long"), F.floor(north / cell_deg).cast("long")), row))


def point_cell(lat: Column, lon: Column, cell_deg: float) -> Column:
    return F.struct(F.floor(lon / cell_deg).cast("long").alias("x"),
                    F.floor(lat / cell_deg).cast("long").alias("y"))


def _with_ends(edges: DataFrame) -> DataFrame:
    """Edge keys with their end points a and b ordered by node id."""
    swap = F.col("u") > F.col("v")
    return edges.select(
        "u", "v", "k",
        F.when(swap, F.col("v_lat")).otherwise(F.col("u_lat")).alias("a_lat"),
        F.when(swap, F.col("v_lon")).otherwise(F.col("u_lon")).alias("a_lon"),
        F.when(swap, F.col("u_lat")).otherwise(F.col("v_lat")).alias("b_lat"),
        F.when(swap, F.col("u_lon")).otherwise(F.col("v_lon")).alias("b_lon"))


def _edge_cells(edges: DataFrame, r_m: float, cell_deg: float) -> DataFrame:
    """Edges with end points ordered by node id, exploded over the cells within ``r_m`` of them."""
    e = _with_ends(edges)
    dlat = r_m / METRES_PER_DEGREE
    south = F.least("a_lat", "b_lat") - dlat
    north = F.greatest("a_lat", "b_lat") + dlat
    dlon = lon_pad_deg(south, north, r_m)
    # Valid points lie within the world's bounds, so padded boxes are clipped to them; this keeps
    # the cells of very wide searches (far points) to a handful per segment.
    west = F.greatest(F.least("a_lon", "b_lon") - dlon, F.lit(-180.0))
    east = F.least(F.greatest("a_lon", "b_lon") + dlon, F.lit(180.0))
    south = F.greatest(south, F.lit(-90.0))
    north = F.least(north, F.lit(90.0))
    return e.select("*", F.explode(cells_of_segment(
        west, south, east, north, dlat, dlon, cell_deg)).alias("cell"))


def _best(coords: DataFrame, cells: DataFrame, cell_deg: float | None = None,
          on: tuple[str, ...] = ("cell",)) -> DataFrame:
    """Per coordinate: the candidate of least (millimetres, u, v, k).

    With ``cell_deg`` the coordinate's cell is computed here; otherwise
    ``coords`` already carries the join columns ``on``.
    """
    p = coords
    if cell_deg is not None:
        p = coords.select("latitude", "longitude",
                          point_cell(F.col("latitude"), F.col("longitude"), cell_deg).alias("cell"))
    d = segment_distance_m("latitude", "longitude", "a_lat", "a_lon", "b_lat", "b_lon")
    cand = p.join(cells, list(on)).select(
        "latitude", "longitude",
        F.struct(F.rint(d * 1000.0).cast("long").alias("mm"), "u", "v", "k",
                 d.alias("dist_m")).alias("c"))
    return cand.groupBy("latitude", "longitude").agg(F.min("c").alias("c")).select(
        "latitude", "longitude", "c.u", "c.v", "c.k", "c.dist_m")


def _segments(edges: DataFrame) -> DataFrame:
    """One straight segment per node pair, keyed by its smallest ``(u, v, k)`` edge.

    Directed twins and parallel edges between the same two nodes have the
    same geometry, so they tie on distance and the smallest key wins; only
    that edge needs to be a candidate. End points are ordered by node id so
    every twin measures exactly the same distance.
    """
    swap = F.col("u") > F.col("v")
    e = edges.select(
        F.least("u", "v").alias("na"), F.greatest("u", "v").alias("nb"),
        F.struct(F.struct("u", "v", "k").alias("key"),
                 F.when(swap, F.col("v_lat")).otherwise(F.col("u_lat")).alias("a_lat"),
                 F.when(swap, F.col("v_lon")).otherwise(F.col("u_lon")).alias("a_lon"),
                 F.when(swap, F.col("u_lat")).otherwise(F.col("v_lat")).alias("b_lat"),
                 F.when(swap, F.col("u_lon")).otherwise(F.col("v_lon")).alias("b_lon")).alias("s"))
    return e.groupBy("na", "nb").agg(F.min("s").alias("s")).select(
        F.col("s.key.u").alias("u"), F.col("s.key.v").alias("v"), F.col("s.key.k").alias("k"),
        F.col("s.a_lat").alias("u_lat"), F.col("s.a_lon").alias("u_lon"),
        F.col("s.b_lat").alias("v_lat"), F.col("s.b_lon").alias("v_lon"))


def _cell_arrays(cells: DataFrame) -> DataFrame:
    """Per grid cell, the array of candidate segments near it, by ascending ``(u, v, k)``."""
    return cells.groupBy(F.col("cell.x").alias("cx"), F.col("cell.y").alias("cy")).agg(
        F.sort_array(F.collect_list(F.struct("u", "v", "k", "a_lat", "a_lon", "b_lat", "b_lon"))).alias("cands"))


def _with_nearest(points: DataFrame) -> DataFrame:
    """Add ``_best``: of the segments in ``cands``, that of least (millimetres, u, v, k), or NULL.

    The distance is :func:`roadtrace.functions.geo.segment_distance_m` with the
    same arithmetic, in columns that keep their intermediate values, so that no
    long expression is computed twice. As the segments are in key order, the
    first of those at the least distance wins.
    """
    kx, ky = F.col("_kx"), F.lit(METRES_PER_DEGREE)
    plat, plon = F.col("latitude"), F.col("longitude")

    def along(e: Column) -> Column:
        num = -(e["ax"] * e["dx"] + e["ay"] * e["dy"])
        t = F.try_divide(num, e["dx"] * e["dx"] + e["dy"] * e["dy"])
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(t, F.lit(0.0))))

    def metres(e: Column, t: Column) -> Column:
        cx, cy = e["ax"] + t * e["dx"], e["ay"] + t * e["dy"]
        return F.sqrt(cx * cx + cy * cy)

    p = points.withColumn("_rel", F.transform("cands", lambda e: F.struct(
        ((e["a_lon"] - plon) * kx).alias("ax"), ((e["a_lat"] - plat) * ky).alias("ay"),
        ((e["b_lon"] - plon) * kx - (e["a_lon"] - plon) * kx).alias("dx"),
        ((e["b_lat"] - plat) * ky - (e["a_lat"] - plat) * ky).alias("dy"))))
    p = p.withColumn("_d", F.zip_with("_rel", F.transform("_rel", along), metres))
    p = p.withColumn("_mm", F.transform("_d", lambda d: F.rint(d * 1000.0)))
    p = p.withColumn("_at", (F.array_position("_mm", F.array_min("_mm")) - 1).cast("int"))
    won = F.get("cands", F.col("_at"))
    return p.withColumn("_best", F.when(F.col("_at").isNotNull(), F.struct(
        won["u"].alias("u"), won["v"].alias("v"), won["k"].alias("k"), F.get("_d", F.col("_at")).alias("dist_m"))))


def _lookup(points: DataFrame, arrays: DataFrame, cell_deg: float) -> DataFrame:
    """Each point row with ``_best``: its candidate of least (millimetres, u, v, k), or NULL.

    A per-row equi-join on the point's cell (broadcast when the arrays fit)
    and a minimum over the cell's short candidate array: no aggregation, so
    every row, repeats included, passes through without a shuffle.
    """
    cols = points.columns
    p = points.select("*", F.floor(F.col("latitude") / cell_deg).cast("long").alias("_cy"),
                      F.floor(F.col("longitude") / cell_deg).cast("long").alias("_cx"))
    j = p.join(arrays, (p["_cx"] == arrays["cx"]) & (p["_cy"] == arrays["cy"]), "left")
    j = j.withColumn("_kx", F.lit(METRES_PER_DEGREE) * F.cos(F.radians(F.col("latitude"))))
    return _with_nearest(j.select(*[p[c] for c in cols], "cands", "_kx")).select(*cols, "_best")


def _boxes(cells: DataFrame, halvings: int) -> DataFrame:
    """Boxes of the cells ``x, y`` that are ``halvings`` times larger than the given ones."""
    return cells.groupBy(*[F.shiftright(c, halvings).alias(c) for c in ("x", "y")]).agg(
        F.min("west").alias("west"), F.min("south").alias("south"), F.max("east").alias("east"), F.max("north").alias("north"))


def _may_hold_nearest(pairs: DataFrame) -> DataFrame:
    """Of pairs of a coordinate and a cell's box, those whose box can hold the coordinate's nearest segment.

    No segment is nearer than its box. Each side of a box is touched by one of
    its segments, which is at most as far as the farther end of that side.
    """
    lon = F.lit(METRES_PER_DEGREE) * F.cos(F.radians("latitude"))
    east, west = (F.col("east") - F.col("longitude")) * lon, (F.col("west") - F.col("longitude")) * lon
    north, south = ((F.col(c) - F.col("latitude")) * METRES_PER_DEGREE for c in ("north", "south"))
    none = F.lit(0.0)
    least = F.hypot(F.greatest(west, -east, none), F.greatest(south, -north, none))
    most = F.least(F.hypot(F.least(F.abs(west), F.abs(east)), F.greatest(F.abs(south), F.abs(north))),
                   F.hypot(F.greatest(F.abs(west), F.abs(east)), F.least(F.abs(south), F.abs(north))))
    bounded = pairs.select("latitude", "longitude", "x", "y", least.alias("least"), most.alias("most"))
    nearest = F.min("most").over(Window.partitionBy("latitude", "longitude"))
    return (bounded.withColumn("nearest", nearest).filter(F.col("least") <= F.col("nearest") + FAR_SLACK_M)
            .select("latitude", "longitude", "x", "y"))


def _far_round(remaining: DataFrame, segs: DataFrame) -> DataFrame:
    """Match the last, far points exactly, by a search over their distinct coordinates.

    Every segment belongs to the cell of its first end, and a cell's box covers
    its segments. From the largest cells to the smallest, each coordinate goes
    on only into those that can hold its nearest segment, so it meets the few
    segments at the network's near side, however large the network is.
    Returns ``latitude, longitude, u, v, k, dist_m`` per distinct coordinate.
    """
    cell = point_cell(F.col("a_lat"), F.col("a_lon"), FAR_CELLS_DEG[-1])
    placed = _with_ends(segs).select("*", cell["x"].alias("x"), cell["y"].alias("y"))
    smallest = checkpointed(placed.groupBy("x", "y").agg(
        F.min(F.least("a_lon", "b_lon")).alias("west"), F.min(F.least("a_lat", "b_lat")).alias("south"),
        F.max(F.greatest("a_lon", "b_lon")).alias("east"), F.max(F.greatest("a_lat", "b_lat")).alias("north")))
    levels = [_boxes(smallest, FAR_HALVINGS * i) for i in range(len(FAR_CELLS_DEG) - 1, 0, -1)] + [smallest]
    # Coordinates take little room, but each meets many boxes; a fixed number of partitions keeps them spread.
    parts = int(remaining.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coords = remaining.select("latitude", "longitude").repartition(parts, "latitude", "longitude").distinct()
    # The largest cells are a few hundred at most, as they cover the earth.
    reached = _may_hold_nearest(coords.crossJoin(F.broadcast(levels[0])))
    for boxes in levels[1:]:
        within = boxes.withColumns({f"in_{c}": F.shiftright(c, FAR_HALVINGS) for c in ("x", "y")})
        reached = _may_hold_nearest(reached.withColumnsRenamed({"x": "in_x", "y": "in_y"}).join(
            broadcast_if_small(within), ["in_x", "in_y"]))
    return _best(reached, broadcast_if_small(placed), on=("x", "y"))


def _unmatched(points: DataFrame) -> DataFrame:
    return points.select("*", F.lit(None).cast("long").alias("u"), F.lit(None).cast("long").alias("v"),
                         F.lit(None).cast("int").alias("k"), F.lit(None).cast("double").alias("dist_m"))


def _unpack(looked: DataFrame) -> DataFrame:
    return looked.select(*[c for c in looked.columns if c != "_best"],
                         F.col("_best.u").alias("u"), F.col("_best.v").alias("v"),
                         F.col("_best.k").alias("k"), F.col("_best.dist_m").alias("dist_m"))


class Network:
    """The road segments and their candidate grids, built once and reused by every match.

    Segments are written once; each grid of cell
    arrays is built the first time a (radius, cell) pair is asked for and
    written too, so repeated matching over the same network (micro-batches
    of a stream, regions, retries) neither rebuilds nor re-shuffles it.
    """

    def __init__(self, edges: DataFrame):
        self._base = run_dir(edges.sparkSession, "segments")
        self.segs = write_table(_segments(edges.select("u", "v", "k", "u_lat", "u_lon", "v_lat", "v_lon")),
                                f"{self._base}/segments", compression="zstd")
        self._grids: dict[tuple[float, float], tuple[DataFrame, int]] = {}

    def grid(self, r: float, c: float) -> tuple[DataFrame, int]:
        """Cell arrays for radius ``r`` and cell size ``c``, and the number of (segment, cell) rows."""
        key = (r, c)
        if key not in self._grids:
            cells = _edge_cells(self.segs, r, c)
            rows = cells.count()
            path = f"{self._base}/grid-{len(self._grids)}"
            arrays = write_table(_cell_arrays(cells), path, compression="zstd") if rows else None
            self._grids[key] = (arrays, rows)
        return self._grids[key]

    def arrays(self, r: float, c: float, rows_bound: int) -> DataFrame:
        """The grid's arrays, marked for broadcast when ``rows_bound`` fits the budget."""
        arrays, _ = self.grid(r, c)
        return F.broadcast(arrays) if fits_broadcast(_edge_cells(self.segs, r, c), rows_bound) \
            else arrays


_NETWORKS: dict[int, tuple[DataFrame, Network]] = {}


def network_for(edges: DataFrame) -> Network:
    """The prepared :class:`Network` of an edges DataFrame, built on first use in this process."""
    hit = _NETWORKS.get(id(edges))
    if hit is not None and hit[0] is edges:
        return hit[1]
    if len(_NETWORKS) > 16:
        _NETWORKS.clear()
    net = Network(edges)
    _NETWORKS[id(edges)] = (edges, net)
    return net


def match_rows(points: DataFrame, edges: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
               cell_deg: float = DEFAULT_CELL_DEG, growth: int = DEFAULT_GROWTH,
               max_dist_m: float | None = None, near_rounds: int = 1, work_dir: str | None = None) -> DataFrame:
    """Every row of ``points`` (with ``latitude``, ``longitude``) plus its nearest ``u, v, k, dist_m``.

    Round 1 looks each point up in a grid of cells holding the segments
    within ``radius_m``; a winner closer than the radius is exact. In further
    ``near_rounds``, points left over are looked up again with the radius and
    cell multiplied by ``growth``. Any still left are settled by a search from
    large to small cells over their distinct coordinates (:func:`_far_round`). With
    ``max_dist_m`` a single round with a radius beyond the cut-off decides
    every point, and those farther than the cut-off get NULL edge columns.
    Without edges every edge column is NULL. The network's grids are
    prepared once per edges DataFrame (:func:`network_for`). Looked-up rows are
    written below ``work_dir``, by default a new folder, and the result reads them.
    """
    net = network_for(edges)
    if max_dist_m is not None:
        r = max_dist_m + 1.0
        c = max(cell_deg, r / METRES_PER_DEGREE)
        arrays, rows = net.grid(r, c)
        if rows == 0:
            return _unmatched(points)
        out = _unpack(_lookup(points, net.arrays(r, c, rows), c))
        near = F.col("dist_m") <= F.lit(max_dist_m)
        return out.select(*points.columns, *[F.when(near, F.col(x)).alias(x)
                                             for x in ("u", "v", "k", "dist_m")])
    r, c = radius_m, cell_deg
    # Widening r and the cell together never raises the cells per segment much
    # ((extent + 2r) / cell shrinks), so the first grid, with room for one extra
    # cell per side, bounds every later one.
    grid_rows = net.grid(r, c)[1] * (4 if near_rounds > 1 else 1)
    if grid_rows == 0:
        return _unmatched(points)
    parts = []
    cur = points
    work_dir = work_dir or run_dir(points.sparkSession, "looked-up")
    for near_round in range(max(1, near_rounds)):
        looked = write_table(_lookup(cur, net.arrays(r, c, grid_rows), c), f"{work_dir}/round-{near_round}",
                             compression="zstd")
        # A winner within the radius (less a millimetre, for the rounding of ties) is exact.
        sure = F.col("_best.dist_m") <= F.lit(r - 0.001)
        parts.append(_unpack(looked.filter(sure)))
        cur = looked.filter(~F.coalesce(sure, F.lit(False))).drop("_best")
        if cur.isEmpty():
            cur = None
            break
        r, c = r * growth, c * growth
    if cur is not None:
        far = _far_round(cur, net.segs)
        parts.append(cur.join(far, ["latitude", "longitude"]).select(
            *points.columns, "u", "v", "k", "dist_m"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def nearest_edge(points: DataFrame, edges: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                 cell_deg: float = DEFAULT_CELL_DEG, growth: int = DEFAULT_GROWTH,
                 max_dist_m: float | None = None, keep: tuple[str, ...] = (), work_dir: str | None = None) -> DataFrame:
    """Each point's nearest directed edge: ``traj_id, timestamp, latitude, longitude, u, v, k, dist_km``.

    With ``max_dist_m`` points farther than that from every edge keep NULL
    edge columns; without it every point is matched however far, and there
    are no rows when there are no edges.
    """
    cols = ["traj_id", "timestamp", "latitude", "longitude", *keep]
    m = match_rows(points.select(*cols), edges, radius_m, cell_deg, growth, max_dist_m, work_dir=work_dir)
    if max_dist_m is None:
        m = m.filter(F.col("u").isNotNull())
    return m.select(*cols, "u", "v", "k", (F.col("dist_m") / 1000.0).alias("dist_km"))


def endpoint_distances(matched: DataFrame, edges: DataFrame,
                       radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Great-circle km from each matched point to its edge's two nodes, 6 decimals."""
    e = broadcast_if_small(edges.select("u", "v", "k", "u_lat", "u_lon", "v_lat", "v_lon"))
    j = matched.join(e, ["u", "v", "k"])
    return j.select(
        *matched.columns,
        round_half_even(great_circle_km("latitude", "longitude", "u_lat", "u_lon", radius_km), 6)
        .alias("u_d"),
        round_half_even(great_circle_km("latitude", "longitude", "v_lat", "v_lon", radius_km), 6)
        .alias("v_d"))


MATCHED_COLUMNS = ("traj_id", "timestamp", "speed", "osmid", "highway", "maxspeed", "oneway",
                   "lanes", "u", "v", "k", "u_d", "v_d", "dist")


def match_points(points_with_speed: DataFrame, edges: DataFrame, metric: str = "km",
                 **match_kw) -> DataFrame:
    """The matched-point record: point, speed, edge key and attributes, node and edge distances.

    Keeps ``latitude`` and ``longitude`` (and ``upload_id`` when present) beside
    :data:`MATCHED_COLUMNS` so later windows can order exact-time ties.
    ``metric="degrees"`` stores ``dist`` as the planar distance in degrees to
    the segment (no latitude scaling) instead of km.
    """
    keep = tuple(c for c in ("speed", "upload_id") if c in points_with_speed.columns)
    m = nearest_edge(points_with_speed, edges, keep=keep, **match_kw)
    return matched_record(m, edges, metric)


def matched_record(nearest: DataFrame, edges: DataFrame, metric: str = "km") -> DataFrame:
    """Attach edge attributes and end-node distances to nearest-edge rows.

    ``nearest`` has ``traj_id, timestamp, latitude, longitude, u, v, k,
    dist_km`` and optionally ``speed``, ``upload_id`` and ``region``.
    """
    e = broadcast_if_small(edges)
    j = nearest.join(e, ["u", "v", "k"])
    if metric == "degrees":
        swap = F.col("u") > F.col("v")
        dist = segment_distance_degrees(
            "latitude", "longitude",
            F.when(swap, F.col("v_lat")).otherwise(F.col("u_lat")),
            F.when(swap, F.col("v_lon")).otherwise(F.col("u_lon")),
            F.when(swap, F.col("u_lat")).otherwise(F.col("v_lat")),
            F.when(swap, F.col("u_lon")).otherwise(F.col("v_lon")))
    elif metric == "km":
        dist = F.col("dist_km")
    else:
        raise ValueError("metric must be 'km' or 'degrees'")
    extra = [c for c in ("upload_id", "region") if c in nearest.columns]
    speed = F.col("speed") if "speed" in nearest.columns else F.lit(None).cast("double")
    return j.select(
        "traj_id", "timestamp", speed.alias("speed"), "osmid", "highway", "maxspeed", "oneway",
        "lanes", "u", "v", "k",
        round_half_even(great_circle_km("latitude", "longitude", "u_lat", "u_lon"), 6).alias("u_d"),
        round_half_even(great_circle_km("latitude", "longitude", "v_lat", "v_lon"), 6).alias("v_d"),
        dist.alias("dist"), "latitude", "longitude", *extra)


def union_matches(*parts: DataFrame) -> DataFrame:
    """Concatenate match results (for example of several regions), duplicates kept."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
