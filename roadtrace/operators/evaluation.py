"""Scoring inferred one-way flags against map data, per edge, per way and per road row.

Saved per-edge results arrive as text (as written by the CSV export); they are
parsed back into typed columns first. Way-level flags roll edges up: a way is
two-way if any of its edges is, one-way if any edge is and none is two-way,
and (for inferred flags) two-way when nothing is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import parse_pair, text_to_double, text_to_long

# Road classes compared in the speed-by-class report.
SPEED_CLASSES = ("primary", "secondary", "tertiary", "residential", "trunk", "motorway")
KMH_PER_MPH = 1.609344
SAVED_LONG = ("u", "v", "osmid", "count")
SAVED_INT = ("k", "inf_speed_limit", "inf_lanes")
SAVED_DOUBLE = ("inf_exp_speed", "min_s", "max_s", "q1", "q2", "q3")
SAVED_BOOL = ("inf_oneway", "osm_oneway")
SAVED_TEXT = ("osm_maxspeed", "osm_lanes", "osm_highway")
PARSED_COLUMNS = ("run_id", "u", "v", "k", "osmid", "inf_oneway", "osm_oneway", "inf_exp_speed",
                  "inf_speed_limit", "osm_maxspeed", "inf_lanes", "osm_lanes", "osm_highway",
                  "count", "min_s", "max_s", "q1", "q2", "q3", "uv", "vu")


def text_to_bool(c: Column) -> Column:
    """'True' is true, 'False' false, anything else NULL."""
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def parse_saved_results(saved: DataFrame) -> DataFrame:
    """Typed columns from saved per-edge result text, the vote pair split into ``uv``, ``vu``."""
    cols = {"run_id": F.col("run_id")}
    for c in SAVED_LONG:
        cols[c] = text_to_long(F.col(c)).cast("long")
    for c in SAVED_INT:
        cols[c] = text_to_long(F.col(c)).try_cast("int")
    for c in SAVED_DOUBLE:
        cols[c] = text_to_double(F.col(c))
    for c in SAVED_BOOL:
        cols[c] = text_to_bool(F.col(c))
    for c in SAVED_TEXT:
        cols[c] = F.when(F.col(c) != "", F.col(c))
    pair = parse_pair(F.col("uv_vu"))
    cols["uv"] = pair["first"]
    cols["vu"] = pair["second"]
    return saved.select(*[cols[c].alias(c) for c in PARSED_COLUMNS])


def inferred_way_flag(flag: Column) -> Column:
    """Aggregate: false if any edge is false, else true if any is true, else false."""
    return F.coalesce(F.bool_and(flag), F.lit(False))


def osm_way_flag(flag: Column) -> Column:
    """Aggregate: false if any edge is false, else true if any is true, else NULL."""
    return F.bool_and(flag)


def way_oneway(edge_flags: DataFrame) -> DataFrame:
    """Per ``osmid``: the inferred way flag from ``inf_oneway`` of its edges."""
    return edge_flags.groupBy("osmid").agg(inferred_way_flag(F.col("inf_oneway")).alias("inf_oneway"))


def way_osm_oneway(edge_flags: DataFrame) -> DataFrame:
    """Per ``osmid``: the inferred way flag and the OSM way flag side by side."""
    return edge_flags.groupBy("osmid").agg(
        inferred_way_flag(F.col("inf_oneway")).alias("inf_oneway"),
        osm_way_flag(F.col("osm_oneway")).alias("osm_oneway"))


def update_roads(roads: DataFrame, way_flags: DataFrame) -> DataFrame:
    """Overwrite ``inf_oneway_direction`` where a way flag exists; nothing is inserted.

    ``way_flags`` has one row per ``osmid`` with ``inf_oneway``. Ways are few
    compared with edges and points, but the join is a plain equi-join so the
    planner may shuffle it when both sides are large.
    """
    f = way_flags.select(F.col("osmid").alias("id"), F.col("inf_oneway").alias("_new"),
                         F.lit(True).alias("_hit"))
    j = roads.join(f, "id", "left")
    return j.select("id", "osm_oneway_direction",
                    F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("inf_oneway_direction"))
                    .alias("inf_oneway_direction"))


def compare_roads(way_flags: DataFrame, roads: DataFrame) -> DataFrame:
    """Each way flag beside the roads row with equal id that already has an inferred flag."""
    r = roads.filter(F.col("inf_oneway_direction").isNotNull())
    j = way_flags.join(r, way_flags["osmid"] == r["id"], "left")
    return j.select("osmid", "inf_oneway", "osm_oneway_direction", "inf_oneway_direction")


def roads_accuracy(roads: DataFrame) -> DataFrame:
    """Share of roads with an inferred flag that agree with OSM (missing OSM counts as wrong)."""
    r = roads.filter(F.col("inf_oneway_direction").isNotNull())
    agree = F.count_if(F.col("inf_oneway_direction") == F.col("osm_oneway_direction"))
    return r.agg(F.count(F.lit(1)).alias("scored"), agree.alias("_agree")).select(
        "scored", F.try_divide(F.col("_agree").cast("double"), F.col("scored")).alias("accuracy"))


def edge_accuracy(parsed: DataFrame) -> DataFrame:
    """Per run: edge agreement with unknowns counted wrong, and with unknowns dropped."""
    agg = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("edges"), F.count("inf_oneway").alias("known"),
        F.count_if(F.col("inf_oneway") == F.col("osm_oneway")).alias("agree"))
    return agg.select("run_id", "edges", "known", "agree",
                      F.try_divide(F.col("agree").cast("double"), F.col("edges")).alias("acc_all"),
                      F.try_divide(F.col("agree").cast("double"), F.col("known")).alias("acc_known"))


def way_accuracy(parsed: DataFrame) -> DataFrame:
    """Per run: way-level agreement after dropping unknown edges and rolling up both flags."""
    ways = (parsed.filter(F.col("inf_oneway").isNotNull())
            .groupBy("run_id", "osmid")
            .agg(inferred_way_flag(F.col("inf_oneway")).alias("inf"),
                 osm_way_flag(F.col("osm_oneway")).alias("osm")))
    agg = ways.groupBy("run_id").agg(F.count(F.lit(1)).alias("ways"),
                                     F.count_if(F.col("inf") == F.col("osm")).alias("agree"))
    return agg.select("run_id", "ways", "agree",
                      F.try_divide(F.col("agree").cast("double"), F.col("ways")).alias("accuracy"))


def _known(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("inf_oneway").isNotNull() & F.col("osm_oneway").isNotNull())


def oneway_confusion(parsed: DataFrame) -> DataFrame:
    """Per run, counts of (OSM flag, inferred flag) pairs over edges with both known."""
    return _known(parsed).groupBy("run_id", "osm_oneway", "inf_oneway").agg(
        F.count(F.lit(1)).alias("edges"))


def oneway_outcomes(parsed: DataFrame) -> DataFrame:
    """Each edge with both flags known labelled TP, TN, FP or FN, with its votes and points."""
    inf, osm = F.col("inf_oneway"), F.col("osm_oneway")
    outcome = (F.when(inf & osm, F.lit("TP")).when(~inf & ~osm, F.lit("TN"))
               .when(inf & ~osm, F.lit("FP")).otherwise(F.lit("FN")))
    return _known(parsed).select("run_id", "u", "v", "k", outcome.alias("outcome"), "uv", "vu",
                                 "count")


def vote_ratio(uv: Column, vu: Column) -> Column:
    """Minority over majority votes, NULL votes as 0; NULL when both are 0."""
    a, b = F.coalesce(uv, F.lit(0)), F.coalesce(vu, F.lit(0))
    return F.try_divide(F.least(a, b).cast("double"), F.greatest(a, b))


def false_negative_bands(outcomes: DataFrame, max_points: int = 2000) -> DataFrame:
    """False negatives under ``max_points`` points with their vote ratio and band."""
    r = vote_ratio(F.col("uv"), F.col("vu"))
    band = F.when(r >= 0.55, F.lit("high")).when(r < 0.5, F.lit("low")).when(
        r.isNotNull(), F.lit("middle"))
    return outcomes.filter((F.col("outcome") == "FN") & (F.col("count") < max_points)).select(
        "run_id", "u", "v", "k", "count", r.alias("ratio"), band.alias("band"))


def false_positive_samples(outcomes: DataFrame, lo: int = 11, hi: int = 1999) -> DataFrame:
    """False positives with between ``lo`` and ``hi`` points."""
    return outcomes.filter((F.col("outcome") == "FP") & F.col("count").between(lo, hi)).select(
        "run_id", "u", "v", "k", "uv", "vu", "count")


def highway_counts(parsed: DataFrame) -> DataFrame:
    """Per run, edges per OSM road class, most frequent first."""
    return (parsed.filter(F.col("osm_highway").isNotNull())
            .groupBy("run_id", "osm_highway").agg(F.count(F.lit(1)).alias("edges"))
            .orderBy("run_id", F.desc("edges"), "osm_highway"))


def speed_by_highway(parsed: DataFrame, classes=SPEED_CLASSES) -> DataFrame:
    """Inferred and OSM limits and quartile spreads for edges of the main road classes."""
    return parsed.filter(F.col("osm_highway").isin(*classes)).select(
        "run_id", "u", "v", "k", "osm_highway", "inf_speed_limit", "osm_maxspeed", "q1", "q2", "q3",
        F.abs(F.col("q1") - F.col("q2")).alias("low_spread"),
        F.abs(F.col("q3") - F.col("q2")).alias("high_spread"))


def osm_limit_kmh(maxspeed: Column) -> Column:
    """An OSM speed limit in km/h: plain digits, or digits and ``mph``; anything else is NULL."""
    text = F.trim(maxspeed)
    number = F.regexp_extract(text, r"\A([0-9]+)( mph)?\z", 1).try_cast("double")
    return F.when(text.endswith("mph"), number * F.lit(KMH_PER_MPH)).otherwise(number)


def osm_lane_count(lanes: Column) -> Column:
    """OSM lanes as a number if they are plain digits (not '2;1')."""
    return F.regexp_extract(F.trim(lanes), r"\A[0-9]+\z", 0).try_cast("double")


def score_limits_and_lanes(parsed: DataFrame) -> DataFrame:
    """Per run and road class, inferred limits and lanes beside the values OSM has for the same edges.

    Only edges where both values are known are compared; ``limits`` and
    ``lanes`` say how many those are. Edges without a class form their own row.
    """
    osm, inf = osm_limit_kmh(F.col("osm_maxspeed")), F.col("inf_speed_limit")
    both = osm.isNotNull() & inf.isNotNull()
    lanes = osm_lane_count(F.col("osm_lanes"))
    return parsed.groupBy("run_id", "osm_highway").agg(
        F.count(F.lit(1)).alias("edges"), F.count_if(both).alias("limits"),
        F.avg(F.when(both, inf)).alias("mean_inf_limit"), F.avg(F.when(both, osm)).alias("mean_osm_limit"),
        F.avg(F.abs(inf - osm)).alias("mean_limit_error"),
        F.count_if(lanes.isNotNull() & F.col("inf_lanes").isNotNull()).alias("lanes"),
        F.count_if(lanes == F.col("inf_lanes")).alias("lanes_agree"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
# ---------------------------------------------------------------------------

# Saved per-edge results parsed from text; a CTE named ``parsed``.
PARSED_SAVED_RESULTS_SQL = r"""
parsed AS (
  SELECT run_id,
    CASE WHEN regexp_full_match(trim(u), '[+-]?[0-9]+') THEN CAST(trim(u) AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(trim(v), '[+-]?[0-9]+') THEN CAST(trim(v) AS BIGINT) END AS v,
    CASE WHEN regexp_full_match(trim(k), '[+-]?[0-9]+') THEN CAST(trim(k) AS INTEGER) END AS k,
    CASE WHEN regexp_full_match(trim(osmid), '[+-]?[0-9]+') THEN CAST(trim(osmid) AS BIGINT) END AS osmid,
    CASE inf_oneway WHEN 'True' THEN true WHEN 'False' THEN false END AS inf_oneway,
    CASE osm_oneway WHEN 'True' THEN true WHEN 'False' THEN false END AS osm_oneway,
    CASE WHEN regexp_full_match(trim(inf_exp_speed), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(inf_exp_speed) AS DOUBLE) END AS inf_exp_speed,
    CASE WHEN regexp_full_match(trim(inf_speed_limit), '[+-]?[0-9]+') THEN CAST(trim(inf_speed_limit) AS INTEGER) END AS inf_speed_limit,
    NULLIF(osm_maxspeed, '') AS osm_maxspeed,
    CASE WHEN regexp_full_match(trim(inf_lanes), '[+-]?[0-9]+') THEN CAST(trim(inf_lanes) AS INTEGER) END AS inf_lanes,
    NULLIF(osm_lanes, '') AS osm_lanes,
    NULLIF(osm_highway, '') AS osm_highway,
    CASE WHEN regexp_full_match(trim("count"), '[+-]?[0-9]+') THEN CAST(trim("count") AS BIGINT) END AS "count",
    CASE WHEN regexp_full_match(trim(min_s), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(min_s) AS DOUBLE) END AS min_s,
    CASE WHEN regexp_full_match(trim(max_s), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(max_s) AS DOUBLE) END AS max_s,
    CASE WHEN regexp_full_match(trim(q1), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(q1) AS DOUBLE) END AS q1,
    CASE WHEN regexp_full_match(trim(q2), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(q2) AS DOUBLE) END AS q2,
    CASE WHEN regexp_full_match(trim(q3), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(q3) AS DOUBLE) END AS q3,
    CASE WHEN regexp_full_match(uv_vu, '\s*\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)\s*')
         THEN TRY_CAST(trim(regexp_extract(uv_vu, '^\s*\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)\s*$', 1)) AS BIGINT) END AS uv,
    CASE WHEN regexp_full_match(uv_vu, '\s*\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)\s*')
         THEN TRY_CAST(trim(regexp_extract(uv_vu, '^\s*\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)\s*$', 2)) AS BIGINT) END AS vu
  FROM saved_edge_results
)"""

PARSE_SAVED_RESULTS_SQL = f"WITH {PARSED_SAVED_RESULTS_SQL} SELECT * FROM parsed"

EDGE_ACCURACY_SQL = f"""WITH {PARSED_SAVED_RESULTS_SQL}
SELECT run_id, count(*) AS edges, count(inf_oneway) AS known,
       count(*) FILTER (WHERE inf_oneway = osm_oneway) AS agree,
       (count(*) FILTER (WHERE inf_oneway = osm_oneway))::DOUBLE / count(*) AS acc_all,
       CASE WHEN count(inf_oneway) > 0
            THEN (count(*) FILTER (WHERE inf_oneway = osm_oneway))::DOUBLE / count(inf_oneway) END AS acc_known
FROM parsed GROUP BY run_id"""

WAY_ACCURACY_SQL = f"""WITH {PARSED_SAVED_RESULTS_SQL},
ways AS (
  SELECT run_id, osmid, coalesce(bool_and(inf_oneway), false) AS inf, bool_and(osm_oneway) AS osm
  FROM parsed WHERE inf_oneway IS NOT NULL GROUP BY run_id, osmid
)
SELECT run_id, count(*) AS ways, count(*) FILTER (WHERE inf = osm) AS agree,
       (count(*) FILTER (WHERE inf = osm))::DOUBLE / count(*) AS accuracy
FROM ways GROUP BY run_id"""

ONEWAY_CONFUSION_SQL = f"""WITH {PARSED_SAVED_RESULTS_SQL}
SELECT run_id, osm_oneway, inf_oneway, count(*) AS edges FROM parsed
WHERE inf_oneway IS NOT NULL AND osm_oneway IS NOT NULL GROUP BY ALL"""

ONEWAY_OUTCOMES_SQL = f"""WITH {PARSED_SAVED_RESULTS_SQL}
SELECT run_id, u, v, k,
       CASE WHEN inf_oneway AND osm_oneway THEN 'TP' WHEN NOT inf_oneway AND NOT osm_oneway THEN 'TN'
            WHEN inf_oneway AND NOT osm_oneway THEN 'FP' ELSE 'FN' END AS outcome,
       uv, vu, "count"
FROM parsed WHERE inf_oneway IS NOT NULL AND osm_oneway IS NOT NULL"""

FALSE_NEGATIVE_BANDS_SQL = f"""WITH o AS ({ONEWAY_OUTCOMES_SQL}),
r AS (
  SELECT *, CASE WHEN greatest(coalesce(uv, 0), coalesce(vu, 0)) > 0
            THEN least(coalesce(uv, 0), coalesce(vu, 0))::DOUBLE / greatest(coalesce(uv, 0), coalesce(vu, 0)) END AS ratio
  FROM o WHERE outcome = 'FN' AND "count" < 2000
)
SELECT run_id, u, v, k, "count", ratio,
       CASE WHEN ratio >= 0.55 THEN 'high' WHEN ratio < 0.5 THEN 'low' WHEN ratio IS NOT NULL THEN 'middle' END AS band
FROM r"""

FALSE_POSITIVE_SAMPLES_SQL = f"""WITH o AS ({ONEWAY_OUTCOMES_SQL})
SELECT run_id, u, v, k, uv, vu, "count" FROM o WHERE outcome = 'FP' AND "count" BETWEEN 11 AND 1999"""

HIGHWAY_COUNTS_SQL = f"""WITH {PARSED_SAVED_RESULTS_SQL}
SELECT run_id, osm_highway, count(*) AS edges FROM parsed WHERE osm_highway IS NOT NULL
GROUP BY ALL ORDER BY run_id, edges DESC, osm_highway"""

SPEED_BY_HIGHWAY_SQL = f"""WITH {PARSED_SAVED_RESULTS_SQL}
SELECT run_id, u, v, k, osm_highway, inf_speed_limit, osm_maxspeed, q1, q2, q3,
       abs(q1 - q2) AS low_spread, abs(q3 - q2) AS high_spread
FROM parsed WHERE osm_highway IN ('primary', 'secondary', 'tertiary', 'residential', 'trunk', 'motorway')"""

SCORE_LIMITS_AND_LANES_SQL = f"""WITH {PARSED_SAVED_RESULTS_SQL},
readable AS (
  SELECT *, trim(osm_maxspeed) AS ms,
    CASE WHEN regexp_full_match(trim(osm_lanes), '[0-9]+') THEN trim(osm_lanes)::DOUBLE END AS osm_l
  FROM parsed
),
kmh AS (
  SELECT *, CASE WHEN regexp_full_match(ms, '[0-9]+') THEN ms::DOUBLE
                 WHEN regexp_full_match(ms, '[0-9]+ mph') THEN split_part(ms, ' ', 1)::DOUBLE * 1.609344 END AS osm_s
  FROM readable
)
SELECT run_id, osm_highway, count(*) AS edges, count(osm_s + inf_speed_limit) AS limits,
       avg(inf_speed_limit) FILTER (WHERE osm_s IS NOT NULL) AS mean_inf_limit,
       avg(osm_s) FILTER (WHERE inf_speed_limit IS NOT NULL) AS mean_osm_limit,
       avg(abs(osm_s - inf_speed_limit)) AS mean_limit_error,
       count(osm_l + inf_lanes) AS lanes, count(*) FILTER (WHERE osm_l = inf_lanes) AS lanes_agree
FROM kmh GROUP BY run_id, osm_highway"""

ROADS_ACCURACY_SQL = """
SELECT count(*) AS scored,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE inf_oneway_direction = osm_oneway_direction))::DOUBLE / count(*) END AS accuracy
FROM roads WHERE inf_oneway_direction IS NOT NULL"""


def saved_way_flags_sql(run_id: str = "run-a") -> str:
    """Reference SQL CTE ``flags``: inferred way flags of one saved run."""
    return f"""{PARSED_SAVED_RESULTS_SQL},
flags AS (
  SELECT osmid, coalesce(bool_and(inf_oneway), false) AS inf_oneway
  FROM parsed WHERE run_id = '{run_id}' GROUP BY osmid
)"""


UPDATE_ROADS_SQL = f"""WITH {saved_way_flags_sql()}
SELECT r.id, r.osm_oneway_direction,
       CASE WHEN f.osmid IS NOT NULL THEN f.inf_oneway ELSE r.inf_oneway_direction END AS inf_oneway_direction
FROM roads r LEFT JOIN flags f ON f.osmid = r.id"""

PREVIEW_WAY_FLAGS_SQL = f"""WITH {saved_way_flags_sql()}
SELECT osmid, inf_oneway, count(*) OVER () AS total
FROM flags WHERE osmid IS NOT NULL ORDER BY osmid LIMIT 5"""

COMPARE_ROADS_SQL = f"""WITH {saved_way_flags_sql()}
SELECT f.osmid, f.inf_oneway, r.osm_oneway_direction, r.inf_oneway_direction
FROM flags f LEFT JOIN (SELECT * FROM roads WHERE inf_oneway_direction IS NOT NULL) r ON r.id = f.osmid"""
