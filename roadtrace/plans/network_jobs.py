"""Road-network jobs: drivable ways, the directed edge table, clipping and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import utm_xy, utm_zone
from ..operators import network as N
from .context import Context


def drivable_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ways that are public roads open to cars, with highway value and node count."""
    return N.drivable_ways(Context(spark, tables_dir).table("osm_ways"))


def edge_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five OSM attributes per drivable way, absent tags NULL."""
    return N.edge_attributes(Context(spark, tables_dir).table("osm_ways"))


def build_road_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directed drivable edge table; nodes and edges are written as tables."""
    return Context(spark, tables_dir).edges().select(*N.EDGE_COLUMNS)


def project_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points and road nodes in metres, in the one UTM zone of the points' mean longitude."""
    ctx = Context(spark, tables_dir)
    points = ctx.points()
    mean = points.agg(F.avg("longitude").alias("lon"), F.avg("latitude").alias("lat")).first()
    if mean["lon"] is None:
        zone, south = 31, False
    else:
        zone, south = utm_zone(mean["lon"]), mean["lat"] < 0
    nodes = N.latest_nodes(ctx.table("osm_nodes"))
    rows = points.select(F.lit("point").alias("kind"), F.lit(None).cast("long").alias("id"),
                         "latitude", "longitude").unionByName(
        nodes.select(F.lit("node").alias("kind"), F.col("node_id").alias("id"),
                     F.col("lat").alias("latitude"), F.col("lon").alias("longitude")))
    x, y = utm_xy(F.col("latitude"), F.col("longitude"), zone, south)
    return rows.select("kind", "id", "latitude", "longitude", x.alias("x"), y.alias("y"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.
# ---------------------------------------------------------------------------

def _tag_sql(key: str) -> str:
    return f"list_filter(tags, lambda t: t.key = '{key}')[1].value"


# Ways that are public roads open to cars; CTE ``dw`` with the way's tags of interest.
DRIVABLE_SQL = f"""
dw AS (
  SELECT way_id, node_refs, {_tag_sql('highway')} AS highway, {_tag_sql('maxspeed')} AS maxspeed,
         {_tag_sql('oneway')} AS oneway_tag, {_tag_sql('lanes')} AS lanes,
         {_tag_sql('junction')} AS junction, {_tag_sql('access')} AS access
  FROM osm_ways
  WHERE {_tag_sql('highway')} IS NOT NULL
    AND {_tag_sql('highway')} NOT IN ({", ".join(repr(h) for h in N.NON_DRIVABLE_HIGHWAYS)})
    AND coalesce({_tag_sql('access')} <> 'private', true)
)"""

DRIVABLE_WAYS_SQL = f"""WITH {DRIVABLE_SQL}
SELECT way_id, highway, CAST(len(node_refs) AS INTEGER) AS nodes FROM dw"""

EDGE_ATTRIBUTES_SQL = f"""WITH {DRIVABLE_SQL}
SELECT way_id AS osmid, highway, maxspeed, oneway_tag AS oneway, lanes FROM dw"""

# Directed drivable edges with attributes and end coordinates; CTE ``edges``.
ROAD_EDGES_SQL = DRIVABLE_SQL + """,
nodes AS (
  SELECT node_id, b.lat AS lat, b.lon AS lon FROM (
    SELECT node_id, max(struct_pack(version := version, lat := lat, lon := lon)) AS b
    FROM osm_nodes GROUP BY node_id)
),
seg AS (
  SELECT way_id AS osmid, highway, maxspeed, lanes, i AS pos, node_refs[i] AS a, node_refs[i + 1] AS b,
         coalesce(oneway_tag = '-1', false) AS rev,
         coalesce(oneway_tag <> '-1' AND (oneway_tag IN ('yes', 'true', '1') OR junction = 'roundabout'),
                  oneway_tag IS NULL AND junction = 'roundabout', false) AS fwd
  FROM dw, range(1, len(node_refs)) AS r(i)
),
directed AS (
  SELECT a AS u, b AS v, osmid, pos, highway, maxspeed, lanes, rev OR fwd AS oneway FROM seg
  WHERE a <> b AND NOT rev
  UNION ALL
  SELECT b AS u, a AS v, osmid, pos, highway, maxspeed, lanes, rev OR fwd AS oneway FROM seg
  WHERE a <> b AND NOT fwd
),
edges AS (
  SELECT d.u, d.v,
         CAST(row_number() OVER (PARTITION BY d.u, d.v ORDER BY d.osmid, d.pos) - 1 AS INTEGER) AS k,
         d.osmid, d.highway, d.maxspeed, d.oneway, d.lanes,
         p.lat AS u_lat, p.lon AS u_lon, q.lat AS v_lat, q.lon AS v_lon
  FROM directed d JOIN nodes p ON p.node_id = d.u JOIN nodes q ON q.node_id = d.v
)"""

BUILD_ROAD_NETWORK_SQL = f"WITH {ROAD_EDGES_SQL} SELECT * FROM edges"
