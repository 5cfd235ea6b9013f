"""Road network from an OSM-style extract: drivable ways, directed edges, clipping.

Ways carry tags as ``array<struct<key, value>>``; a key that appears twice
takes its first value. Each consecutive node pair of a drivable way becomes
one straight directed edge ``(u, v, k)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, great_circle_km

# Highway values that are not public roads open to cars.
NON_DRIVABLE_HIGHWAYS = (
    "abandoned", "bridleway", "bus_guideway", "construction", "corridor", "cycleway",
    "elevator", "escalator", "footway", "no", "path", "pedestrian", "planned", "platform",
    "proposed", "raceway", "razed", "service", "steps", "track",
)
# oneway tag values meaning one-way in node order, and against node order.
ONEWAY_FORWARD = ("yes", "true", "1")
ONEWAY_REVERSE = ("-1",)
EDGE_COLUMNS = ("u", "v", "k", "osmid", "highway", "maxspeed", "oneway", "lanes",
                "u_lat", "u_lon", "v_lat", "v_lon")


def tag(tags: str | Column, key: str) -> Column:
    """Value of the first tag with ``key`` (exact match), NULL when absent."""
    t = F.col(tags) if isinstance(tags, str) else tags
    return F.get(F.filter(t, lambda x: x["key"] == F.lit(key)), 0)["value"]


def latest_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node id: the row with the highest version.

    Rows that share the highest version but disagree on position (overlapping
    extracts) resolve to the highest latitude, then longitude, so the result
    does not depend on row order.
    """
    best = F.max(F.struct("version", "lat", "lon", "tags")).alias("b")
    return nodes.groupBy("node_id").agg(best).select(
        "node_id", F.col("b.lat").alias("lat"), F.col("b.lon").alias("lon"),
        F.col("b.tags").alias("tags"), F.col("b.version").alias("version"))


def drivable_filter(tags: str = "tags") -> Column:
    hw = tag(tags, "highway")
    access = tag(tags, "access")
    return (hw.isNotNull() & ~hw.isin(*NON_DRIVABLE_HIGHWAYS)
            & (access.isNull() | (access != "private")))


def drivable_ways(ways: DataFrame) -> DataFrame:
    """Ways that are public roads open to cars: way_id, highway, number of node refs."""
    return ways.filter(drivable_filter()).select(
        "way_id", tag("tags", "highway").alias("highway"),
        F.size("node_refs").cast("int").alias("nodes"))


def edge_attributes(ways: DataFrame) -> DataFrame:
    """The five OSM attributes of each drivable way, as stored; absent tags NULL."""
    return ways.filter(drivable_filter()).select(
        F.col("way_id").alias("osmid"),
        *[tag("tags", k).alias(k) for k in ("highway", "maxspeed", "oneway", "lanes")])


def build_road_network(nodes: DataFrame, ways: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Directed drivable edges with attributes and end-node coordinates.

    Returns ``(nodes, edges)``: the deduplicated nodes and the edge table.
    Two-way roads give both directions; ``oneway`` yes/true/1 and roundabouts
    keep node order only, ``oneway=-1`` keeps the reverse only. Pairs with an
    unknown node or a repeated node are dropped. ``k`` numbers edges sharing
    ``(u, v)`` from 0 by way id, then position in the way.
    """
    nodes = latest_nodes(nodes)
    ow = tag("tags", "oneway")
    reverse = F.coalesce(ow.isin(*ONEWAY_REVERSE), F.lit(False))
    roundabout = F.coalesce(tag("tags", "junction") == "roundabout", F.lit(False))
    forward = ~reverse & (F.coalesce(ow.isin(*ONEWAY_FORWARD), F.lit(False)) | roundabout)
    w = ways.filter(drivable_filter()).select(
        F.col("way_id").alias("osmid"), "node_refs",
        tag("tags", "highway").alias("highway"), tag("tags", "maxspeed").alias("maxspeed"),
        tag("tags", "lanes").alias("lanes"),
        F.coalesce(reverse, F.lit(False)).alias("_rev"),
        F.coalesce(forward, F.lit(False)).alias("_fwd"))
    n = F.size("node_refs")
    pairs = F.arrays_zip(F.slice("node_refs", 1, n - 1).alias("a"),
                         F.slice("node_refs", 2, n - 1).alias("b"))
    seg = w.select("*", F.posexplode(F.when(n >= 2, pairs)).alias("pos", "p")).select(
        "osmid", "highway", "maxspeed", "lanes", "_rev", "_fwd", "pos",
        F.col("p.a").alias("a"), F.col("p.b").alias("b")).filter(F.col("a") != F.col("b"))
    one = F.col("_rev") | F.col("_fwd")
    fwd = seg.filter(~F.col("_rev")).select(
        F.col("a").alias("u"), F.col("b").alias("v"), "osmid", "pos", "highway", "maxspeed",
        one.alias("oneway"), "lanes")
    back = seg.filter(~F.col("_fwd")).select(
        F.col("b").alias("u"), F.col("a").alias("v"), "osmid", "pos", "highway", "maxspeed",
        one.alias("oneway"), "lanes")
    directed = fwd.unionByName(back)
    nu = nodes.select(F.col("node_id").alias("u"), F.col("lat").alias("u_lat"),
                      F.col("lon").alias("u_lon"))
    nv = nodes.select(F.col("node_id").alias("v"), F.col("lat").alias("v_lat"),
                      F.col("lon").alias("v_lon"))
    edges = directed.join(nu, "u", "inner").join(nv, "v", "inner")
    k = F.row_number().over(Window.partitionBy("u", "v").orderBy("osmid", "pos")) - 1
    edges = edges.withColumn("k", k.cast("int"))
    return nodes, edges.select(*EDGE_COLUMNS)


def clip_network(edges: DataFrame, boxes: DataFrame) -> DataFrame:
    """Edges with both ends inside a box (bounds inclusive), one row per (region, edge).

    ``boxes`` has ``region, west, south, east, north``. Region boxes are few
    (one per region), so the range join broadcasts them.
    """
    def inside(lat: str, lon: str) -> Column:
        return (F.col(lat).between(F.col("south"), F.col("north"))
                & F.col(lon).between(F.col("west"), F.col("east")))

    return (edges.join(F.broadcast(boxes), inside("u_lat", "u_lon") & inside("v_lat", "v_lon"))
            .select(F.col("region").cast("int").alias("region"), "u", "v", "k"))


def network_around(edges: DataFrame, centres: DataFrame, dist_m: float = 500.0,
                   cell_deg: float = 0.01) -> DataFrame:
    """Edges with both end nodes within ``dist_m`` (haversine) of each centre.

    ``centres`` has ``id, latitude, longitude``. Node cells and the cells a
    centre's circle can reach are equi-joined, so no pair far apart is tested.
    """
    from .matching import cells_of_box, lon_pad_deg, point_cell
    # Degrees of latitude spanned by dist_m, with a 1% margin; the exact test is haversine.
    dlat = 1.01 * dist_m / 1000.0 / (EARTH_RADIUS_KM * 3.141592653589793 / 180.0)
    c = centres.select("id", "latitude", "longitude",
                       (F.lit(dlat)).alias("_dlat"),
                       (lon_pad_deg(F.col("latitude") - dlat, F.col("latitude") + dlat, dist_m)
                        * F.lit(1.01)).alias("_dlon"))
    around = int(round(360 / cell_deg))

    def wrapped(cell: Column) -> Column:
        """The cell with its column counted once around the earth, so 180 and -180 degrees meet."""
        return F.struct(F.pmod(cell["x"], F.lit(around)).alias("x"), cell["y"].alias("y"))

    reached = cells_of_box(
        F.col("longitude") - F.least("_dlon", F.lit(180.0)), F.col("latitude") - F.col("_dlat"),
        F.col("longitude") + F.least("_dlon", F.lit(180.0)), F.col("latitude") + F.col("_dlat"), cell_deg)
    c = c.select("id", "latitude", "longitude",
                 F.explode(F.array_distinct(F.transform(reached, wrapped))).alias("cell"))
    e = edges.select("u", "v", "k", "u_lat", "u_lon", "v_lat", "v_lon",
                     wrapped(point_cell(F.col("u_lat"), F.col("u_lon"), cell_deg)).alias("cell"))
    j = e.join(c, "cell")
    near_u = great_circle_km("latitude", "longitude", "u_lat", "u_lon") * 1000.0 <= dist_m
    near_v = great_circle_km("latitude", "longitude", "v_lat", "v_lon") * 1000.0 <= dist_m
    return j.filter(near_u & near_v).select(F.col("id").alias("file_id"), "u", "v", "k")
