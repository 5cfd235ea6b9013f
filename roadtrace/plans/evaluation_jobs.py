"""Jobs that score inferred one-way flags: saved result runs, the roads table, fresh inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import edges as E
from ..operators import evaluation as V
from ..operators.ordering import preview
from ..session import run_dir, write_table
from .context import Context
from .edge_jobs import EDGE_METADATA_CTE_SQL


def parse_saved_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved per-edge result text read back into typed columns."""
    return V.parse_saved_results(Context(spark, tables_dir).table("saved_edge_results"))


def _saved_way_flags(spark: SparkSession, tables_dir: str, run_id: str) -> DataFrame:
    parsed = parse_saved_results(spark, tables_dir).filter(F.col("run_id") == run_id)
    return V.way_oneway(parsed)


def update_roads(spark: SparkSession, tables_dir: str, run_id: str = "run-a") -> DataFrame:
    """The roads table with the inferred flag overwritten for ways of one saved run.

    Written as a new snapshot (the input table is never modified) and returned as read back.
    """
    roads = Context(spark, tables_dir).table("roads")
    updated = V.update_roads(roads, _saved_way_flags(spark, tables_dir, run_id))
    return write_table(updated, f"{run_dir(spark, 'roads')}/roads")


def preview_way_flags(spark: SparkSession, tables_dir: str, run_id: str = "run-a", n: int = 5) -> DataFrame:
    """The first ``n`` way flags of one saved run by ``osmid``, and how many it has in all."""
    flags = _saved_way_flags(spark, tables_dir, run_id).where("osmid is not null")
    first, total = preview(flags, ["osmid"], n)
    return first.select("osmid", "inf_oneway", F.lit(total).cast("long").alias("total"))


def compare_roads(spark: SparkSession, tables_dir: str, run_id: str = "run-a") -> DataFrame:
    """Each saved way flag beside the roads row that already has an inferred flag."""
    roads = Context(spark, tables_dir).table("roads")
    return V.compare_roads(_saved_way_flags(spark, tables_dir, run_id), roads)


def roads_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of roads with an inferred flag that agree with OSM."""
    return V.roads_accuracy(Context(spark, tables_dir).table("roads"))


def edge_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run, edge-level agreement with unknowns counted wrong and dropped."""
    return V.edge_accuracy(parse_saved_results(spark, tables_dir))


def way_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run, way-level agreement after dropping unknown edges."""
    return V.way_accuracy(parse_saved_results(spark, tables_dir))


def oneway_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run, two-by-two counts of OSM against inferred flags."""
    return V.oneway_confusion(parse_saved_results(spark, tables_dir))


def oneway_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved edge with both flags labelled TP, TN, FP or FN."""
    return V.oneway_outcomes(parse_saved_results(spark, tables_dir))


def false_negative_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False negatives under 2,000 points with their vote ratio band."""
    return V.false_negative_bands(oneway_outcomes(spark, tables_dir))


def false_positive_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False positives with 11 to 1,999 points."""
    return V.false_positive_samples(oneway_outcomes(spark, tables_dir))


def highway_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run, edges per OSM road class, most frequent first."""
    return V.highway_counts(parse_saved_results(spark, tables_dir))


def speed_by_highway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limits and quartile spreads of saved edges in the six main road classes."""
    return V.speed_by_highway(parse_saved_results(spark, tables_dir))


def score_limits_and_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run and road class, inferred speed limits and lanes against OSM's."""
    return V.score_limits_and_lanes(parse_saved_results(spark, tables_dir))


def _fresh_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return E.edge_metadata(ctx.matched(), ctx.edges())


def way_oneway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred one-way flags of freshly inferred edges rolled up to ways."""
    return V.way_oneway(_fresh_metadata(spark, tables_dir))


def way_osm_oneway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred and OSM one-way flags of freshly inferred edges rolled up to ways."""
    return V.way_osm_oneway(_fresh_metadata(spark, tables_dir))


def score_roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll fresh edge inferences up to ways, update the roads table, score it against OSM.

    The updated roads table is written as a new snapshot with the same rows as before.
    """
    ctx = Context(spark, tables_dir)
    flags = V.way_oneway(_fresh_metadata(spark, tables_dir))
    updated = write_table(V.update_roads(ctx.table("roads"), flags),
                          f"{run_dir(spark, 'roads')}/roads")
    return V.roads_accuracy(updated).select(F.col("scored").alias("roads_scored"), "accuracy")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables for the jobs on fresh inference.
# ---------------------------------------------------------------------------

WAY_ONEWAY_SQL = f"""WITH {EDGE_METADATA_CTE_SQL}
SELECT osmid, coalesce(bool_and(inf_oneway), false) AS inf_oneway FROM md GROUP BY osmid"""

WAY_OSM_ONEWAY_SQL = f"""WITH {EDGE_METADATA_CTE_SQL}
SELECT osmid, coalesce(bool_and(inf_oneway), false) AS inf_oneway, bool_and(osm_oneway) AS osm_oneway
FROM md GROUP BY osmid"""

SCORE_ROADS_SQL = f"""WITH {EDGE_METADATA_CTE_SQL},
flags AS (SELECT osmid, coalesce(bool_and(inf_oneway), false) AS f FROM md GROUP BY osmid),
updated AS (
  SELECT r.id, r.osm_oneway_direction,
         CASE WHEN flags.osmid IS NOT NULL THEN flags.f ELSE r.inf_oneway_direction END AS inf
  FROM roads r LEFT JOIN flags ON flags.osmid = r.id
)
SELECT count(*) AS roads_scored,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE inf = osm_oneway_direction))::DOUBLE / count(*) END AS accuracy
FROM updated WHERE inf IS NOT NULL"""
