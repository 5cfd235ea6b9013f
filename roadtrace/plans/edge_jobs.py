"""Jobs over matched points: nearest edges, per-edge statistics and the inferred road attributes.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame. Stages shared between
jobs (standardized points, the road network, matched points) come from
:class:`roadtrace.plans.context.Context`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import round_half_even, segment_distance_degrees
from ..operators import edges as E
from ..operators import matching, trips
from ..session import broadcast_if_small, run_dir, write_table
from .context import Context
from .ingest_jobs import SPEEDS_SQL, haversine_km_sql
from .network_jobs import ROAD_EDGES_SQL

KEY = list(E.EDGE_KEY)


def nearest_edge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid point's nearest directed drivable edge and its distance, however far."""
    return Context(spark, tables_dir).nearest()


def nearest_edge_within(spark: SparkSession, tables_dir: str,
                        max_dist_m: float = 50.0) -> DataFrame:
    """As :func:`nearest_edge`, but points farther than ``max_dist_m`` keep NULL edge columns."""
    return Context(spark, tables_dir).nearest(max_dist_m=max_dist_m)


def match_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid point's edge on its trajectory's most plausible drive, in the direction driven."""
    ctx = Context(spark, tables_dir)
    return trips.match_trajectories(ctx.points(), ctx.edges())


def endpoint_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle km from each matched point to its edge's two end nodes."""
    return Context(spark, tables_dir).matched().select(
        "traj_id", "timestamp", "u", "v", "k", "u_d", "v_d")


def save_matched_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matched-point record of every valid point, as written and read back."""
    return Context(spark, tables_dir).matched().select(*matching.MATCHED_COLUMNS)


def direction_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched point, its direction vote from the previous point on the same edge."""
    voted = E.direction_votes(Context(spark, tables_dir).matched())
    return voted.select("traj_id", "timestamp", "u", "v", "k", "vote")


def _metadata(ctx: Context, **kw) -> DataFrame:
    return E.edge_metadata(ctx.matched(), ctx.edges(), **kw)


def edge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched points per directed edge."""
    return Context(spark, tables_dir).matched().groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("count"))


def edge_speed_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edge the lowest speed and the highest (capped at 120), both rounded to 2 decimals."""
    m = Context(spark, tables_dir).matched()
    top = F.max("speed")
    return m.groupBy(*KEY).agg(
        round_half_even(F.min("speed"), 2).alias("min_s"),
        round_half_even(F.when(top > E.MAX_EDGE_SPEED_KMH, F.lit(E.MAX_EDGE_SPEED_KMH))
                        .otherwise(top), 2).alias("max_s"))


def _with_all_edges(m: DataFrame, q: DataFrame) -> DataFrame:
    return m.select(*KEY).distinct().join(q, KEY, "left").select(*KEY, "q1", "q2", "q3")


def edge_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated speed quartiles per edge, not rounded."""
    m = Context(spark, tables_dir).matched()
    return _with_all_edges(m, E.exact_quartiles(m, KEY, "speed"))


def edge_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate speed quartiles per edge in constant memory per edge."""
    m = Context(spark, tables_dir).matched()
    return _with_all_edges(m, E.approx_quartiles(m, KEY, "speed"))


def edge_running_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-dependent running quartile estimate per edge."""
    return E.running_quartiles(Context(spark, tables_dir).matched()).select(*KEY, "q1", "q2", "q3")


def edge_max_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest point-to-edge distance per edge, in km."""
    return Context(spark, tables_dir).matched().groupBy(*KEY).agg(
        F.max("dist").alias("max_dist_km"))


def edge_direction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction vote totals per edge, NULL rather than 0 without votes."""
    voted = E.direction_votes(Context(spark, tables_dir).matched())
    return voted.groupBy(*KEY).agg(
        F.sum(F.when(F.col("vote") == "uv", F.lit(1))).cast("long").alias("uv"),
        F.sum(F.when(F.col("vote") == "vu", F.lit(1))).cast("long").alias("vu"))


def edge_osm_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent non-null OSM attributes among each edge's points, ties to the lowest."""
    m = Context(spark, tables_dir).matched()
    return m.groupBy(*KEY).agg(*[F.mode(c, deterministic=True).alias(c)
                                 for c in ("osmid", "highway", "maxspeed", "oneway", "lanes")])


def oneway_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way flag as executed: unknown unless both directions have votes."""
    c = edge_direction_counts(spark, tables_dir)
    return c.select(*KEY, E.oneway_ratio(F.col("uv"), F.col("vu")).alias("inf_oneway"))


def oneway_guarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way flag as described: one-sided votes, or a low ratio with enough votes."""
    c = edge_direction_counts(spark, tables_dir)
    return c.select(*KEY, E.oneway_guarded(F.col("uv"), F.col("vu")).alias("inf_oneway"))


def oneway_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way unless both directions have votes."""
    c = edge_direction_counts(spark, tables_dir)
    return c.select(*KEY, E.oneway_strict(F.col("uv"), F.col("vu")).alias("oneway"))


def edge_metadata(spark: SparkSession, tables_dir: str, quartiles: str = "exact",
                  oneway_rule: str = "ratio") -> DataFrame:
    """Flagship: from raw pings and the OSM extract, the inferred attributes of every used edge.

    Standardizes the uploads (quarantining bad rows), matches every point to
    its nearest edge, writes the matched points, aggregates per edge and
    writes the per-edge table, which is returned as read back.
    """
    ctx = Context(spark, tables_dir)
    md = _metadata(ctx, quartiles=quartiles, oneway_rule=oneway_rule)
    return write_table(md, f"{run_dir(spark, 'edge_metadata')}/edges")


def speed_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected speed and inferred speed limit per edge."""
    md = _metadata(Context(spark, tables_dir))
    return md.select(*KEY, "inf_exp_speed", "inf_speed_limit")


def lane_count(spark: SparkSession, tables_dir: str, metric: str = "km") -> DataFrame:
    """Lanes per edge from the widest point offset, 3.6 m per lane."""
    ctx = Context(spark, tables_dir)
    if metric == "km":
        off = ctx.matched().select(*KEY, "dist")
    elif metric == "degrees":
        off = _offsets_in_degrees(ctx)
    else:
        raise ValueError("metric must be 'km' or 'degrees'")
    return off.groupBy(*KEY).agg(E.lane_count(F.max("dist")).alias("inf_lanes"))


def _offsets_in_degrees(ctx: Context) -> DataFrame:
    """Matched points with ``dist`` replaced by the planar offset in degrees to the segment."""
    edges = broadcast_if_small(ctx.edges().select(*KEY, "u_lat", "u_lon", "v_lat", "v_lon"))
    swap = F.col("u") > F.col("v")
    deg = segment_distance_degrees(
        "latitude", "longitude",
        F.when(swap, F.col("v_lat")).otherwise(F.col("u_lat")),
        F.when(swap, F.col("v_lon")).otherwise(F.col("u_lon")),
        F.when(swap, F.col("u_lat")).otherwise(F.col("v_lat")),
        F.when(swap, F.col("u_lon")).otherwise(F.col("v_lon")))
    m = ctx.matched()
    return m.join(edges, KEY).select(*[c for c in m.columns if c != "dist"], deg.alias("dist"))


def edge_metadata_reference_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge inference with running quartiles and offsets in degrees, as the original pipeline ran."""
    ctx = Context(spark, tables_dir)
    md = E.edge_metadata(_offsets_in_degrees(ctx), ctx.edges(), quartiles="running")
    return md.select(*KEY, "count", "q1", "q2", "q3", "inf_exp_speed", "inf_speed_limit",
                     "inf_lanes", "inf_oneway")


def export_edge_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-edge result written as CSV text with a header; returns the text as read back."""
    ctx = Context(spark, tables_dir)
    text = edge_results_text(_metadata(ctx))
    path = f"{run_dir(spark, 'export_edge_results')}/csv"
    (text.write.option("header", True).option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(text.schema).csv(path)).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text.columns])


def edge_results_text(md: DataFrame) -> DataFrame:
    """All columns as text; booleans True/False, NULL as empty, the vote pair as ``(3, None)``."""
    def txt(c: str):
        dt = md.schema[c].dataType.simpleString()
        if dt == "boolean":
            return F.when(F.col(c), F.lit("True")).when(~F.col(c), F.lit("False")).otherwise(F.lit(""))
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    cols = [c for c in E.METADATA_COLUMNS if c not in ("uv", "vu")]
    return md.select(*[txt(c).alias(c) for c in cols],
                     E.uv_vu_text(F.col("uv"), F.col("vu")).alias("uv_vu"))


def lookup_edges(spark: SparkSession, tables_dir: str,
                 key: tuple[int, int, int] | None = None) -> DataFrame:
    """Edge keys that received points; with ``key``, that edge's statistics (no row if unseen)."""
    md = _metadata(Context(spark, tables_dir))
    out = E.lookup_edges(md, key)
    return out if key is not None else out.select(*KEY)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.
# Nearest edges are found by brute force over every (point, edge) pair.
# ---------------------------------------------------------------------------

def _segment_m_sql() -> str:
    """Metres from (latitude, longitude) to segment a-b in the local plane at the point."""
    kx = "(111195.08 * cos(latitude * 0.017453292519943295))"
    ax, ay = f"((a_lon - longitude) * {kx})", "((a_lat - latitude) * 111195.08)"
    bx, by = f"((b_lon - longitude) * {kx})", "((b_lat - latitude) * 111195.08)"
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t0 = f"(CASE WHEN {len2} > 0 THEN -({ax} * {dx} + {ay} * {dy}) / {len2} ELSE 0.0 END)"
    t = f"(CASE WHEN {t0} < 0 THEN 0.0 WHEN {t0} > 1 THEN 1.0 ELSE {t0} END)"
    cx, cy = f"({ax} + {t} * {dx})", f"({ay} + {t} * {dy})"
    return f"sqrt({cx} * {cx} + {cy} * {cy})"


# Every point with speed, its nearest edge and the matched-point record; CTE ``matched``.
MATCHED_SQL = SPEEDS_SQL + "," + ROAD_EDGES_SQL + f""",
coords AS (SELECT DISTINCT latitude, longitude FROM speeds),
eseg AS (
  SELECT u, v, k,
         CASE WHEN u > v THEN v_lat ELSE u_lat END AS a_lat, CASE WHEN u > v THEN v_lon ELSE u_lon END AS a_lon,
         CASE WHEN u > v THEN u_lat ELSE v_lat END AS b_lat, CASE WHEN u > v THEN u_lon ELSE v_lon END AS b_lon
  FROM edges
),
cand AS (
  SELECT latitude, longitude, u, v, k, {_segment_m_sql()} AS dist_m FROM coords, eseg
),
best AS (
  SELECT latitude, longitude,
         min(struct_pack(mm := CAST(round_even(dist_m * 1000, 0) AS BIGINT), u := u, v := v, k := k,
                         d := dist_m)) AS b
  FROM cand GROUP BY latitude, longitude
),
matched AS (
  SELECT s.traj_id, s."timestamp", s.latitude, s.longitude, s.speed, s.upload_id,
         e.osmid, e.highway, e.maxspeed, e.oneway, e.lanes, e.u, e.v, e.k,
         round_even({haversine_km_sql('s.latitude', 's.longitude', 'e.u_lat', 'e.u_lon')} * 1e6, 0) / 1e6 AS u_d,
         round_even({haversine_km_sql('s.latitude', 's.longitude', 'e.v_lat', 'e.v_lon')} * 1e6, 0) / 1e6 AS v_d,
         b.b.d / 1000 AS dist
  FROM speeds s JOIN best b ON b.latitude = s.latitude AND b.longitude = s.longitude
  JOIN edges e ON e.u = b.b.u AND e.v = b.b.v AND e.k = b.b.k
)"""

NEAREST_EDGE_SQL = f"""WITH {MATCHED_SQL}
SELECT traj_id, "timestamp", latitude, longitude, u, v, k, dist AS dist_km FROM matched"""

NEAREST_EDGE_WITHIN_SQL = f"""WITH {MATCHED_SQL}
SELECT traj_id, "timestamp", latitude, longitude,
       CASE WHEN dist <= 0.05 THEN u END AS u, CASE WHEN dist <= 0.05 THEN v END AS v,
       CASE WHEN dist <= 0.05 THEN k END AS k, CASE WHEN dist <= 0.05 THEN dist END AS dist_km
FROM matched"""

ENDPOINT_DISTANCES_SQL = f"""WITH {MATCHED_SQL}
SELECT traj_id, "timestamp", u, v, k, u_d, v_d FROM matched"""

SAVE_MATCHED_POINTS_SQL = f"""WITH {MATCHED_SQL}
SELECT traj_id, "timestamp", speed, osmid, highway, maxspeed, oneway, lanes, u, v, k, u_d, v_d, dist
FROM matched"""

# Matched points with their direction vote; CTE ``voted``.
VOTED_SQL = MATCHED_SQL + """,
prev AS (
  SELECT *, lag("timestamp") OVER w AS p_ts, lag(v_d) OVER w AS p_vd
  FROM matched WINDOW w AS (PARTITION BY u, v, k, traj_id ORDER BY "timestamp", latitude, longitude)
),
voted AS (
  SELECT *, CASE WHEN p_ts IS NOT NULL AND epoch_us("timestamp") - epoch_us(p_ts) < 120000000
                 THEN CASE WHEN v_d > p_vd THEN 'vu' ELSE 'uv' END END AS vote
  FROM prev
)"""

DIRECTION_VOTES_SQL = f"""WITH {VOTED_SQL}
SELECT traj_id, "timestamp", u, v, k, vote FROM voted"""


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


# One row per edge with points: every statistic and inferred attribute; CTE ``md``.
EDGE_METADATA_CTE_SQL = VOTED_SQL + f""",
agg AS (
  SELECT u, v, k, count(*) AS "count", min(speed) AS lo, max(speed) AS hi, max(dist) AS max_dist,
         CAST(NULLIF(count(*) FILTER (WHERE vote = 'uv'), 0) AS BIGINT) AS uv,
         CAST(NULLIF(count(*) FILTER (WHERE vote = 'vu'), 0) AS BIGINT) AS vu,
         quantile_cont(speed, 0.25) AS eq1, quantile_cont(speed, 0.5) AS eq2,
         quantile_cont(speed, 0.75) AS eq3
  FROM voted GROUP BY u, v, k
),
md AS (
  SELECT a.u, a.v, a.k, e.osmid,
         CASE WHEN a.uv IS NOT NULL AND a.vu IS NOT NULL
              THEN least(a.uv, a.vu) / greatest(a.uv, a.vu) < 0.55 END AS inf_oneway,
         e.oneway AS osm_oneway, {_r2('a.eq2')} AS inf_exp_speed,
         CAST(floor((CASE WHEN {_r2('a.eq3')} IS NOT NULL AND {_r2('a.eq3')} <> 0
                           AND {_r2("CASE WHEN a.hi > 120 THEN 120.0 ELSE a.hi END")} - {_r2('a.eq3')} >= 40
                          THEN {_r2('a.eq3')}
                          ELSE {_r2("CASE WHEN a.hi > 120 THEN 120.0 ELSE a.hi END")} END) / 10) * 10 + 10
              AS INTEGER) AS inf_speed_limit,
         e.maxspeed AS osm_maxspeed,
         CAST(greatest(ceil(ceil(a.max_dist * 1000.0) * 2.0 / 3.6), 1) AS INTEGER) AS inf_lanes,
         e.lanes AS osm_lanes, e.highway AS osm_highway, a."count",
         {_r2('a.lo')} AS min_s, {_r2("CASE WHEN a.hi > 120 THEN 120.0 ELSE a.hi END")} AS max_s,
         {_r2('a.eq1')} AS q1, {_r2('a.eq2')} AS q2, {_r2('a.eq3')} AS q3, a.uv, a.vu,
         a.eq1, a.eq2, a.eq3, a.max_dist
  FROM agg a JOIN edges e ON e.u = a.u AND e.v = a.v AND e.k = a.k
)"""

EDGE_METADATA_SQL = f"""WITH {EDGE_METADATA_CTE_SQL}
SELECT u, v, k, osmid, inf_oneway, osm_oneway, inf_exp_speed, inf_speed_limit, osm_maxspeed,
       inf_lanes, osm_lanes, osm_highway, "count", min_s, max_s, q1, q2, q3, uv, vu
FROM md"""

EDGE_COUNTS_SQL = f'WITH {EDGE_METADATA_CTE_SQL} SELECT u, v, k, "count" FROM md'
EDGE_SPEED_RANGE_SQL = f"WITH {EDGE_METADATA_CTE_SQL} SELECT u, v, k, min_s, max_s FROM md"
EDGE_QUARTILES_SQL = f"""WITH {EDGE_METADATA_CTE_SQL}
SELECT u, v, k, eq1 AS q1, eq2 AS q2, eq3 AS q3 FROM md"""
EDGE_MAX_OFFSET_SQL = f"WITH {EDGE_METADATA_CTE_SQL} SELECT u, v, k, max_dist AS max_dist_km FROM md"
EDGE_DIRECTION_COUNTS_SQL = f"WITH {EDGE_METADATA_CTE_SQL} SELECT u, v, k, uv, vu FROM md"
ONEWAY_RATIO_SQL = f"WITH {EDGE_METADATA_CTE_SQL} SELECT u, v, k, inf_oneway FROM md"
ONEWAY_GUARDED_SQL = f"""WITH {EDGE_METADATA_CTE_SQL},
c AS (SELECT u, v, k, coalesce(uv, 0) AS a, coalesce(vu, 0) AS b FROM md)
SELECT u, v, k,
       CASE WHEN a + b = 0 THEN NULL WHEN a = 0 OR b = 0 THEN true
            WHEN least(a, b) / greatest(a, b) < 0.55 AND a + b >= 11 THEN true ELSE false END AS inf_oneway
FROM c"""
ONEWAY_STRICT_SQL = f"""WITH {EDGE_METADATA_CTE_SQL}
SELECT u, v, k, NOT (coalesce(uv, 0) > 0 AND coalesce(vu, 0) > 0) AS oneway FROM md"""
SPEED_LIMIT_SQL = f"""WITH {EDGE_METADATA_CTE_SQL}
SELECT u, v, k, inf_exp_speed, inf_speed_limit FROM md"""
LANE_COUNT_SQL = f"WITH {EDGE_METADATA_CTE_SQL} SELECT u, v, k, inf_lanes FROM md"
LOOKUP_EDGES_SQL = f"WITH {EDGE_METADATA_CTE_SQL} SELECT u, v, k FROM md"


def _consensus_sql(col: str) -> str:
    return f"""c_{col} AS (
  SELECT u, v, k, {col} FROM (
    SELECT u, v, k, {col}, row_number() OVER (PARTITION BY u, v, k ORDER BY count(*) DESC, {col}) AS r
    FROM matched WHERE {col} IS NOT NULL GROUP BY u, v, k, {col}) WHERE r = 1
)"""


EDGE_OSM_CONSENSUS_SQL = f"""WITH {MATCHED_SQL},
keys AS (SELECT DISTINCT u, v, k FROM matched),
{", ".join(_consensus_sql(c) for c in ("osmid", "highway", "maxspeed", "oneway", "lanes"))}
SELECT keys.u, keys.v, keys.k, c_osmid.osmid, c_highway.highway, c_maxspeed.maxspeed,
       c_oneway.oneway, c_lanes.lanes
FROM keys
LEFT JOIN c_osmid USING (u, v, k) LEFT JOIN c_highway USING (u, v, k)
LEFT JOIN c_maxspeed USING (u, v, k) LEFT JOIN c_oneway USING (u, v, k)
LEFT JOIN c_lanes USING (u, v, k)"""
