"""Per-edge statistics over matched points, and the road attributes inferred from them.

Input is the matched-point record (see :func:`roadtrace.operators.matching.match_points`):
one row per point with its speed, edge key ``(u, v, k)``, the edge's OSM
attributes, distances to the edge's end nodes (``u_d``, ``v_d``, km) and to the
edge itself (``dist``).

Everything here is a built-in aggregate with a partial (map-side) step, so a
hot edge is pre-aggregated before the shuffle. Exact quartiles avoid a
per-edge value buffer: speeds are first counted per ``(edge, speed)``, the
needed ranks located by running counts within 1 km/h bins, and only the
values at those ranks are joined back. The one order-dependent statistic is
the running quartile estimate of :mod:`.running`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import round_half_even
from .ordering import DEFAULT_BUCKET_SECONDS, with_neighbours
from .running import EDGE_KEY, QUARTILES, Estimate, running_estimates

# Two points on one edge and trajectory closer in time than this (strictly) cast a vote.
VOTE_GAP_SECONDS = 120
# An edge's highest speed is capped at this many km/h.
MAX_EDGE_SPEED_KMH = 120.0
# One-way when the minority direction's share of the majority is under this.
ONEWAY_RATIO = 0.55
# Votes an edge needs before a low ratio counts, under the guarded rule.
ONEWAY_MIN_VOTES = 11
# The speed-limit base falls back to the top speed when q3 is this far below it.
SPEED_LIMIT_GAP_KMH = 40.0
# Speed limits are multiples of this many km/h.
SPEED_LIMIT_STEP_KMH = 10
# Width of one lane in metres.
LANE_WIDTH_M = 3.6


def _key(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}{c}") for c in EDGE_KEY]


# ---------------------------------------------------------------------------
# Direction votes
# ---------------------------------------------------------------------------

def direction_votes(matched: DataFrame, gap_seconds: int = VOTE_GAP_SECONDS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    keys: tuple[str, ...] = ("traj_id",)) -> DataFrame:
    """Add ``vote``: 'uv' or 'vu' from the previous point of the same trajectory on the same edge.

    Points of one ``(u, v, k, traj_id)`` are ordered by timestamp, latitude,
    longitude. A point whose previous point is strictly less than
    ``gap_seconds`` earlier votes 'vu' when its distance to v grew and 'uv'
    otherwise (an unchanged distance votes 'uv'). Other points vote NULL.
    ``keys`` identify a trajectory.
    """
    order = ["timestamp", "latitude", "longitude"]
    s = with_neighbours(matched, ["u", "v", "k", *keys], order, [*order, "v_d"],
                        next=False, bucket_seconds=bucket_seconds)
    gap = F.unix_micros("timestamp") - F.unix_micros(F.col("_prev.timestamp"))
    vote = F.when(F.col("_prev").isNotNull() & (gap < F.lit(gap_seconds * 1_000_000)),
                  F.when(F.col("v_d") > F.col("_prev.v_d"), F.lit("vu")).otherwise(F.lit("uv")))
    return s.withColumn("vote", vote).drop("_prev")


# ---------------------------------------------------------------------------
# Quartiles
# ---------------------------------------------------------------------------

def exact_quartiles(values: DataFrame, keys: list[str], value: str,
                    weight: str | None = None, probs=QUARTILES,
                    bin_width: float = 1.0) -> DataFrame:
    """Linear-interpolated quantiles of ``value`` per ``keys``, NULL values skipped.

    The quantile at ``p`` sits at position ``p * (n - 1)`` of the sorted values;
    between two ranks it is ``lo + (hi - lo) * frac``. ``weight`` optionally
    gives each row a multiplicity (for pre-counted histograms).

    Skew-safe: rows are first counted per distinct ``(keys, value)``; running
    counts are taken within ``bin_width`` bins of the value, with per-bin
    totals carried across bins, so no group's values are ever gathered in one
    buffer. Returns ``keys`` plus ``q1, q2, q3`` (named ``q{i}`` by position).
    """
    w = F.col(weight) if weight else F.lit(1)
    hist = (values.filter(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.sum(w).cast("long").alias("_c"))
            .withColumn("_bin", F.floor(F.col(value) / F.lit(bin_width)).cast("long")))
    bins = hist.groupBy(*keys, "_bin").agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    wt = Window.partitionBy(*keys)
    bins = bins.select(*keys, "_bin", F.coalesce(F.sum("_bc").over(wb), F.lit(0)).alias("_before"),
                       F.sum("_bc").over(wt).alias("_n"))
    wv = (Window.partitionBy(*keys, "_bin").orderBy(value)
          .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (hist.join(bins, [*keys, "_bin"])
              .select(*keys, value, "_n",
                      (F.col("_before") + F.coalesce(F.sum("_c").over(wv), F.lit(0))).alias("_lo"),
                      F.col("_c")))
    # Rank positions needed per group: floor and ceil of p * (n - 1) for each p.
    targets = []
    for i, p in enumerate(probs, start=1):
        pos = F.lit(p) * (F.col("_n") - 1)
        targets.append(F.struct(F.lit(i).alias("i"), F.floor(pos).cast("long").alias("r"),
                                F.lit("lo").alias("side"), (pos - F.floor(pos)).alias("frac")))
        targets.append(F.struct(F.lit(i).alias("i"), F.ceil(pos).cast("long").alias("r"),
                                F.lit("hi").alias("side"), (pos - F.floor(pos)).alias("frac")))
    # A rank r holds value x when _lo <= r < _lo + _c; each rank hits one row.
    hits = ranked.select(*keys, value, F.explode(F.filter(F.array(*targets), lambda t: (
        t["r"] >= F.col("_lo")) & (t["r"] < F.col("_lo") + F.col("_c")))).alias("t"))
    picked = hits.groupBy(*keys, F.col("t.i").alias("i")).agg(
        F.max(F.when(F.col("t.side") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("t.side") == "hi", F.col(value))).alias("_vhi"),
        F.max("t.frac").alias("_frac"))
    q = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    picked = picked.select(*keys, "i", F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(q)
                           .alias("q"))
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}")
          for i in range(1, len(probs) + 1)])


def approx_quartiles(values: DataFrame, keys: list[str], value: str,
                     accuracy: int = 10_000, probs=QUARTILES) -> DataFrame:
    """Approximate quantiles in constant memory per group (``percentile_approx``).

    Each result is one of the group's values whose rank is within
    ``n / accuracy`` of the exact position.
    """
    agg = values.groupBy(*keys).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(len(probs))])


def running_quartiles_fold(speeds) -> tuple:
    """The running quartile estimate after folding ``speeds`` in order."""
    estimate = Estimate()
    for s in speeds:
        estimate.add(float(s))
    return tuple(estimate.q)


def running_quartiles(matched: DataFrame, partitions: int | None = None) -> DataFrame:
    """The order-dependent running quartile estimate per edge.

    Each edge's non-null speeds are folded in the order ``traj_id, timestamp,
    latitude, longitude``; see :mod:`.running` for how an edge's points are
    spread over tasks. Edges with points but no speed get NULL quartiles.
    """
    folded = running_estimates(matched, partitions)
    return matched.select(*EDGE_KEY).distinct().join(folded, list(EDGE_KEY), "left")


# ---------------------------------------------------------------------------
# One aggregation per edge
# ---------------------------------------------------------------------------

def edge_aggregates(voted: DataFrame, max_speed_kmh: float = MAX_EDGE_SPEED_KMH,
                    consensus: bool = True) -> DataFrame:
    """Counts, speed range, largest offset, vote totals and OSM consensus per edge, in one pass.

    ``voted`` is matched points with a ``vote`` column. A vote total is NULL,
    not 0, when there is no such vote. Consensus attributes (when asked for)
    are the most frequent non-null value, ties to the lowest.
    """
    top = F.max("speed")
    modes = [F.mode(c, deterministic=True).alias(f"osm_{c}")
             for c in ("osmid", "highway", "maxspeed", "oneway", "lanes")] if consensus else []
    return voted.groupBy(*EDGE_KEY).agg(
        F.count(F.lit(1)).alias("count"),
        round_half_even(F.min("speed"), 2).alias("min_s"),
        round_half_even(F.when(top > max_speed_kmh, F.lit(max_speed_kmh)).otherwise(top), 2)
        .alias("max_s"),
        F.max("dist").alias("max_dist"),
        F.sum(F.when(F.col("vote") == "uv", F.lit(1))).cast("long").alias("uv"),
        F.sum(F.when(F.col("vote") == "vu", F.lit(1))).cast("long").alias("vu"),
        *modes,
    )


# ---------------------------------------------------------------------------
# Inference rules (column expressions over per-edge rows)
# ---------------------------------------------------------------------------

def oneway_ratio(uv: Column, vu: Column, ratio: float = ONEWAY_RATIO) -> Column:
    """Unknown unless both directions have votes; then minority / majority < ``ratio``."""
    both = uv.isNotNull() & vu.isNotNull()
    return F.when(both, F.try_divide(F.least(uv, vu), F.greatest(uv, vu)) < F.lit(ratio))


def oneway_guarded(uv: Column, vu: Column, ratio: float = ONEWAY_RATIO,
                   min_votes: int = ONEWAY_MIN_VOTES) -> Column:
    """One-sided votes mean one-way; a low ratio counts only with ``min_votes`` votes."""
    a, b = F.coalesce(uv, F.lit(0)), F.coalesce(vu, F.lit(0))
    n = a + b
    low = F.try_divide(F.least(a, b), F.greatest(a, b)) < F.lit(ratio)
    return (F.when(n == 0, F.lit(None).cast("boolean"))
            .when((a == 0) | (b == 0), F.lit(True))
            .when(low & (n >= min_votes), F.lit(True))
            .otherwise(F.lit(False)))


def oneway_strict(uv: Column, vu: Column) -> Column:
    """One-way unless both directions have votes."""
    return ~((F.coalesce(uv, F.lit(0)) > 0) & (F.coalesce(vu, F.lit(0)) > 0))


def oneway_outlier(uv_moves: Column, vu_moves: Column) -> Column:
    """Retired rule: the minority direction is under 10 and outnumbered more than five to one."""
    a, b = F.coalesce(uv_moves, F.lit(0)), F.coalesce(vu_moves, F.lit(0))
    lo, hi = F.least(a, b), F.greatest(a, b)
    return (lo < 10) & (hi > lo * 5)


def speed_limit(max_s: Column, q3: Column, gap: float = SPEED_LIMIT_GAP_KMH,
                step: int = SPEED_LIMIT_STEP_KMH) -> Column:
    """``floor(base / step) * step + step``, base q3 when it sits ``gap`` below max_s, else max_s."""
    use_q3 = q3.isNotNull() & (q3 != 0) & ((max_s - q3) >= F.lit(gap))
    base = F.when(use_q3, q3).otherwise(max_s)
    return (F.floor(base / F.lit(float(step))) * step + step).cast("int")


def lane_count(max_dist_km: Column, lane_width_m: float = LANE_WIDTH_M) -> Column:
    """``greatest(ceil(ceil(offset_m) * 2 / lane_width), 1)``: the offset is half the road."""
    metres = F.ceil(max_dist_km * F.lit(1000.0))
    return F.greatest(F.ceil(metres * F.lit(2.0) / F.lit(lane_width_m)), F.lit(1)).cast("int")


# ---------------------------------------------------------------------------
# The flagship per-edge table
# ---------------------------------------------------------------------------

METADATA_COLUMNS = ("u", "v", "k", "osmid", "inf_oneway", "osm_oneway", "inf_exp_speed",
                    "inf_speed_limit", "osm_maxspeed", "inf_lanes", "osm_lanes", "osm_highway",
                    "count", "min_s", "max_s", "q1", "q2", "q3", "uv", "vu")


def edge_metadata(matched: DataFrame, edges: DataFrame | None = None, quartiles: str = "exact",
                  oneway_rule: str = "ratio",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per directed edge with points: counts, speeds, quartiles, votes and inferred attributes.

    ``quartiles`` is 'exact' (interpolated, then rounded half-even to 2
    decimals), 'approx' (constant memory per edge) or 'running' (the
    order-dependent estimate). ``oneway_rule`` is 'ratio' (as executed:
    unknown unless both directions have votes) or 'guarded'. With ``edges``
    the OSM attributes are the edge's own; without, the most frequent among
    its points.
    """
    voted = direction_votes(matched, bucket_seconds=bucket_seconds)
    agg = edge_aggregates(voted, consensus=edges is None)
    if quartiles == "exact":
        q = exact_quartiles(matched, list(EDGE_KEY), "speed")
        q = q.select(*EDGE_KEY, *[round_half_even(f"q{i}", 2).alias(f"q{i}") for i in (1, 2, 3)])
    elif quartiles == "approx":
        q = approx_quartiles(matched, list(EDGE_KEY), "speed")
        q = q.select(*EDGE_KEY, *[round_half_even(f"q{i}", 2).alias(f"q{i}") for i in (1, 2, 3)])
    elif quartiles == "running":
        q = running_quartiles(matched)
    else:
        raise ValueError("quartiles must be 'exact', 'approx' or 'running'")
    out = agg.join(q, list(EDGE_KEY), "left")
    if edges is not None:
        attrs = edges.select(*EDGE_KEY, F.col("osmid").alias("e_osmid"),
                             F.col("highway").alias("e_highway"),
                             F.col("maxspeed").alias("e_maxspeed"),
                             F.col("oneway").alias("e_oneway"), F.col("lanes").alias("e_lanes"))
        out = out.join(attrs, list(EDGE_KEY), "left")
        for c in ("osmid", "highway", "maxspeed", "oneway", "lanes"):
            out = out.withColumnRenamed(f"e_{c}", f"osm_{c}")
    rule = {"ratio": oneway_ratio, "guarded": oneway_guarded}.get(oneway_rule)
    if rule is None:
        raise ValueError("oneway_rule must be 'ratio' or 'guarded'")
    return out.select(
        F.col("u").cast("long").alias("u"), F.col("v").cast("long").alias("v"),
        F.col("k").cast("int").alias("k"),
        F.col("osm_osmid").cast("long").alias("osmid"),
        rule(F.col("uv"), F.col("vu")).alias("inf_oneway"),
        F.col("osm_oneway").alias("osm_oneway"),
        F.col("q2").alias("inf_exp_speed"),
        speed_limit(F.col("max_s"), F.col("q3")).alias("inf_speed_limit"),
        F.col("osm_maxspeed").alias("osm_maxspeed"),
        lane_count(F.col("max_dist")).alias("inf_lanes"),
        F.col("osm_lanes").alias("osm_lanes"), F.col("osm_highway").alias("osm_highway"),
        F.col("count").cast("long").alias("count"), "min_s", "max_s", "q1", "q2", "q3",
        "uv", "vu")


def lookup_edges(metadata: DataFrame, key: tuple[int, int, int] | None = None) -> DataFrame:
    """Edge keys that received points, or one edge's row (no row when unseen)."""
    if key is None:
        return metadata.select(*EDGE_KEY).distinct()
    u, v, k = key
    return metadata.filter((F.col("u") == u) & (F.col("v") == v) & (F.col("k") == k))


def uv_vu_text(uv: Column, vu: Column) -> Column:
    """The vote pair as tuple text, ``(3, None)`` style."""
    def txt(c):
        return F.coalesce(c.cast("string"), F.lit("None"))
    return F.concat(F.lit("("), txt(uv), F.lit(", "), txt(vu), F.lit(")"))
