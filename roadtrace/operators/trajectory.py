"""Per-trajectory steps: time and distance to the next point, speeds, time groups.

Within a trajectory points are ordered by ``(timestamp, latitude, longitude)``;
exact repeats are interchangeable. Neighbours are found with the skew-safe
bucketed windows of :mod:`.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import (EARTH_RADIUS_KM, elapsed_seconds, great_circle_km, planar_degrees,
                             round_half_even)
from .ordering import DEFAULT_BUCKET_SECONDS, with_neighbours
from .time_runs import run_starts

POINT_ORDER = ("timestamp", "latitude", "longitude")
POINT_COLUMNS = ("traj_id", "timestamp", "latitude", "longitude")
# Rounding of step seconds and kilometres, in decimals.
STEP_DECIMALS = 6
# Point speeds above this many km/h are replaced by it.
MAX_POINT_SPEED_KMH = 180.0
# A time group lasts at most this many seconds from its first point.
TIME_GROUP_SECONDS = 120


def with_steps(points: DataFrame, keys: tuple[str, ...] = ("traj_id",),
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``_prev`` and ``_next`` point structs (timestamp, latitude, longitude).

    ``keys`` identify a trajectory (``traj_id``, or for example ``upload_id,
    traj_id`` when each upload's fragment of a trip is its own trajectory).
    """
    return with_neighbours(points, list(keys), POINT_ORDER, POINT_ORDER,
                           bucket_seconds=bucket_seconds)


def _step(a: str, b: str, radius_km: float):
    """Rounded seconds and kilometres from struct column ``a`` to ``b``."""
    dt = round_half_even(elapsed_seconds(F.col(f"{a}.timestamp"), F.col(f"{b}.timestamp")),
                         STEP_DECIMALS)
    dist = round_half_even(great_circle_km(F.col(f"{a}.latitude"), F.col(f"{a}.longitude"),
                                           F.col(f"{b}.latitude"), F.col(f"{b}.longitude"),
                                           radius_km), STEP_DECIMALS)
    return dt, dist


def step_deltas(points: DataFrame, radius_km: float = EARTH_RADIUS_KM,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Seconds and great-circle km to the next point, 6 decimals; NULL at the last point."""
    s = with_steps(points, bucket_seconds=bucket_seconds).withColumn(
        "_cur", F.struct(*[F.col(c) for c in POINT_ORDER]))
    dt, dist = _step("_cur", "_next", radius_km)
    return s.select(*POINT_COLUMNS, dt.alias("dt_s"), dist.alias("dist_km"))


def _speed(dt, dist, cap: float):
    raw = F.when(dt == 0, F.when(dist > 0, F.lit(cap))).otherwise(
        F.try_divide(dist, dt) * F.lit(3600.0))
    return F.when(raw > cap, F.lit(cap)).otherwise(raw)


def with_point_speed(points: DataFrame, radius_km: float = EARTH_RADIUS_KM,
                     cap_kmh: float = MAX_POINT_SPEED_KMH,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     keys: tuple[str, ...] = ("traj_id",)) -> DataFrame:
    """Add ``speed`` (km/h) toward the next point, keeping all input columns.

    Speed is rounded km over rounded seconds times 3600. Zero seconds give the
    cap if the point moved, else NULL; values above the cap become the cap.
    The last point of a trajectory repeats the previous point's speed (the
    step from its predecessor); a lone point has NULL speed.
    """
    s = with_steps(points, keys, bucket_seconds=bucket_seconds).withColumn(
        "_cur", F.struct(*[F.col(c) for c in POINT_ORDER]))
    dt_n, dist_n = _step("_cur", "_next", radius_km)
    dt_p, dist_p = _step("_prev", "_cur", radius_km)
    speed = F.when(F.col("_next").isNotNull(), _speed(dt_n, dist_n, cap_kmh)).otherwise(
        _speed(dt_p, dist_p, cap_kmh))
    return s.withColumn("speed", speed).drop("_prev", "_next", "_cur")


def point_speed(points: DataFrame, **kw) -> DataFrame:
    """Speed in km/h at each point toward the next point of its trajectory, capped at 180."""
    return with_point_speed(points, **kw).select(*POINT_COLUMNS, "speed")


def point_speed_mps(points: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Uncapped metres per second to the next point (radius 6371009 m), no rounding.

    ``dist_m`` is 0 and ``speed_mps`` NULL at the last point; zero seconds give NULL.
    """
    s = with_steps(points, bucket_seconds=bucket_seconds)
    dist_m = great_circle_km("latitude", "longitude", "_next.latitude", "_next.longitude",
                             EARTH_RADIUS_KM) * F.lit(1000.0)
    secs = elapsed_seconds(F.col("timestamp"), F.col("_next.timestamp"))
    return s.select(*POINT_COLUMNS,
                    F.coalesce(dist_m, F.lit(0.0)).alias("dist_m"),
                    F.when(secs != 0, dist_m / secs).alias("speed_mps"))


def planar_step_distance(points: DataFrame,
                         bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Euclidean step length in degrees to the next point; NULL at the last point."""
    s = with_steps(points, bucket_seconds=bucket_seconds)
    return s.select(*POINT_COLUMNS, planar_degrees("latitude", "longitude", "_next.latitude",
                                                   "_next.longitude").alias("deg"))


def ordered_points(points: DataFrame) -> DataFrame:
    """All points sorted by trajectory (binary order), timestamp, latitude, longitude.

    A global sort: range-partitioned by the sort key, so it spreads a hot
    trajectory over several partitions by time.
    """
    return points.select(*POINT_COLUMNS).orderBy(*POINT_COLUMNS)


def dataset_box(points: DataFrame) -> DataFrame:
    """One box around all points, and the point count (repeats counted)."""
    return points.agg(
        F.min("longitude").alias("west"), F.min("latitude").alias("south"),
        F.max("longitude").alias("east"), F.max("latitude").alias("north"),
        F.count(F.lit(1)).alias("points"))


def time_groups(points: DataFrame, span_seconds: int = TIME_GROUP_SECONDS,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Split trajectories into runs lasting at most ``span_seconds`` from the run's first point.

    Groups depend only on a trajectory's distinct timestamps, so repeats and
    equal times share a group whatever their order. Where groups start is found
    per time bucket (:mod:`.time_runs`), however long a trajectory goes on
    without a gap; each point then counts the few starts of its bucket up to its
    own time. Columns named in ``carry`` are kept beside the point columns.
    """
    bucket_us = max(bucket_seconds, span_seconds) * 1_000_000
    starts = run_starts(points, span_seconds * 1_000_000, bucket_us)
    us = F.unix_micros("timestamp")
    group = F.col("runs_before") + F.size(F.filter("starts", lambda s: s <= us)) - 1
    return (points.withColumn("bucket", F.floor(us / bucket_us).cast("long")).join(starts, ["traj_id", "bucket"])
            .select(*POINT_COLUMNS, *carry, group.cast("int").alias("time_group")))
