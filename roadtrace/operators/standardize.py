"""Ingest: check each upload's column mapping, validate every ping, rename to points.

Standard point schema: ``traj_id STRING, timestamp TIMESTAMP, latitude DOUBLE,
longitude DOUBLE`` (plus ``upload_id``). Rejected rows go to a quarantine with
one reason each; nothing is silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import broadcast_if_small

MAPPING_COLUMNS = ("id_column", "time_column", "lat_column", "lon_column")
# Rejection reasons, in the order they are tested.
REASONS = ("unknown_upload", "missing_columns", "missing_id", "missing_time",
           "missing_coordinate", "out_of_range")


def to_timestamp(c: Column, dtype: T.DataType, time_unit: str = "seconds") -> Column:
    """Raw time values to TIMESTAMP (UTC): epoch numbers in ``time_unit`` or text.

    Values that cannot be read become NULL.
    """
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return F.try_to_timestamp(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return c.cast("timestamp")
    if isinstance(dtype, (T.DateType,)):
        return c.cast("timestamp")
    units = {"seconds": 1_000_000, "milliseconds": 1_000, "microseconds": 1}
    if time_unit not in units:
        raise ValueError(f"time_unit must be one of {sorted(units)}")
    micros = c.cast("double") * F.lit(float(units[time_unit]))
    ok = c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(micros) < F.lit(9.2e18))
    return F.when(ok, F.timestamp_micros(micros.cast("long")))


def parse_timestamps(pings: DataFrame, time_col: str = "pingtimestamp",
                     time_unit: str = "seconds") -> DataFrame:
    """Raw ping times to UTC timestamps; ``has_time`` is false where none could be read."""
    ts = to_timestamp(F.col(time_col), pings.schema[time_col].dataType, time_unit)
    return pings.select("trj_id", time_col, ts.alias("timestamp")).withColumn(
        "has_time", F.col("timestamp").isNotNull())


def _coordinate_state(lat: Column, lon: Column) -> Column:
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    out = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    return F.when(missing, F.lit("missing")).when(out, F.lit("out_of_range")).otherwise(F.lit("valid"))


def rejection_reason(traj_id: str, timestamp: str, latitude: str, longitude: str) -> Column:
    """Why a row with these standard columns is rejected; NULL if it isn't."""
    coord = _coordinate_state(F.col(latitude), F.col(longitude))
    return (F.when(F.col(traj_id).isNull(), F.lit("missing_id"))
            .when(F.col(timestamp).isNull(), F.lit("missing_time"))
            .when(coord == "missing", F.lit("missing_coordinate"))
            .when(coord == "out_of_range", F.lit("out_of_range")))


def validate_coordinates(pings: DataFrame, lat_col: str = "rawlat", lon_col: str = "rawlng",
                         strict: bool = False) -> DataFrame:
    """Per upload: rows, valid, missing (null or NaN), out-of-range and exact-zero counts.

    With ``strict=True`` a ``ValueError`` is raised when any row is invalid.
    """
    lat, lon = F.col(lat_col).cast("double"), F.col(lon_col).cast("double")
    state = _coordinate_state(lat, lon)
    summary = pings.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(state == "valid").alias("valid"),
        F.count_if(state == "missing").alias("missing"),
        F.count_if(state == "out_of_range").alias("out_of_range"),
        F.count_if((lat == 0) & (lon == 0)).alias("zero"),
    )
    if strict:
        bad = summary.agg(F.sum(F.col("missing") + F.col("out_of_range"))).first()[0] or 0
        if bad:
            raise ValueError(f"{bad} pings have missing or out-of-range coordinates")
    return summary


def mapping_check(uploads: DataFrame, columns: list[str]) -> DataFrame:
    """Per upload: the mapped names (id, time, lat, lon order) that the data lacks.

    Names must match a column exactly, case included, with no trimming.
    """
    names = F.array(*[F.col(c) for c in MAPPING_COLUMNS])
    known = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    missing = F.filter(names, lambda x: x.isNull() | ~F.array_contains(known, x))
    return uploads.select("upload_id", *MAPPING_COLUMNS, missing.alias("missing")).withColumn(
        "ok", F.size("missing") == 0)


def standardize_points(pings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per upload: whether its four mapped columns exist, which are missing, and its rows."""
    check = mapping_check(uploads, pings.columns)
    counts = pings.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n"))
    return (check.join(counts, "upload_id", "left")
            .select("upload_id", "ok", "missing",
                    F.when(F.col("ok"), F.coalesce("_n", F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("rows")))


@dataclass
class Standardized:
    """Result of :func:`standardize_uploads`."""

    points: DataFrame       # traj_id, timestamp, latitude, longitude, upload_id
    rejected: DataFrame     # upload_id, reason, and the raw row's columns
    summary: DataFrame      # upload_id, kept, rejected, one count per reason


def _mapped(valid_mappings: list[tuple], pings: DataFrame, which: int, cast) -> Column:
    """The mapped column per row: direct when all valid uploads share one mapping, else a CASE."""
    if len(valid_mappings) == 1:
        name = valid_mappings[0][which]
        return cast(F.col(name), pings.schema[name].dataType)
    expr = None
    for m in valid_mappings:
        cond = F.lit(True)
        for i, c in enumerate(MAPPING_COLUMNS):
            cond = cond & (F.col(f"_m_{c}") == F.lit(m[i]))
        value = cast(F.col(m[which]), pings.schema[m[which]].dataType)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None)


def stage_uploads(pings: DataFrame, uploads: DataFrame, time_unit: str = "seconds") -> DataFrame:
    """Every ping with its standardized columns, a rejection ``reason`` (NULL when kept) and
    ``status`` ('kept' or 'rejected').

    An upload whose mapping names a column the pings lack is rejected whole
    (``missing_columns``); a ping of an upload with no uploads row is
    ``unknown_upload``. Other rows are rejected for a missing id, a missing or
    unreadable time, a null or NaN coordinate, or a coordinate out of range.
    A coordinate of exactly 0 is accepted. One narrow stage: the uploads'
    checks are broadcast after a size check.
    """
    check = mapping_check(uploads, pings.columns).select(
        "upload_id", "ok", *[F.col(c).alias(f"_m_{c}") for c in MAPPING_COLUMNS])
    # Distinct valid mappings are a handful of name tuples over the pings schema.
    valid_mappings = [tuple(r) for r in check.filter("ok").select(
        *[f"_m_{c}" for c in MAPPING_COLUMNS]).distinct().collect()]
    joined = pings.join(broadcast_if_small(check), "upload_id", "left")
    traj = _mapped(valid_mappings, pings, 0, lambda c, t: c.cast("string"))
    ts = _mapped(valid_mappings, pings, 1, lambda c, t: to_timestamp(c, t, time_unit))
    lat = _mapped(valid_mappings, pings, 2, lambda c, t: c.cast("double"))
    lon = _mapped(valid_mappings, pings, 3, lambda c, t: c.cast("double"))
    staged = joined.select(
        *[F.col(c) for c in pings.columns], "ok",
        traj.alias("_traj_id"), ts.alias("_timestamp"), lat.alias("_latitude"),
        lon.alias("_longitude"))
    reason = (F.when(F.col("ok").isNull(), F.lit("unknown_upload"))
              .when(~F.col("ok"), F.lit("missing_columns"))
              .otherwise(rejection_reason("_traj_id", "_timestamp", "_latitude", "_longitude")))
    return staged.withColumn("reason", reason).drop("ok").withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")))


def split_staged(staged: DataFrame, ping_columns: list[str]) -> Standardized:
    """Clean points, quarantine and per-upload counts from :func:`stage_uploads` rows."""
    points = staged.filter(F.col("status") == "kept").select(
        F.col("_traj_id").alias("traj_id"), F.col("_timestamp").alias("timestamp"),
        F.col("_latitude").alias("latitude"), F.col("_longitude").alias("longitude"),
        F.col("upload_id").cast("long").alias("upload_id"))
    rejected = staged.filter(F.col("status") == "rejected").select(
        "upload_id", "reason", *[c for c in ping_columns if c != "upload_id"])
    summary = staged.groupBy("upload_id").agg(
        F.count_if(F.col("reason").isNull()).alias("kept"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    return Standardized(points, rejected, summary)


def standardize_uploads(pings: DataFrame, uploads: DataFrame,
                        time_unit: str = "seconds") -> Standardized:
    """Validate mappings and pings and rename to the standard point schema.

    See :func:`stage_uploads` for the rules; returns clean points
    (``traj_id, timestamp, latitude, longitude, upload_id``), the quarantine
    with a reason per row, and per-upload counts.
    """
    return split_staged(stage_uploads(pings, uploads, time_unit), pings.columns)


def standard_points(pings: DataFrame, uploads: DataFrame, time_unit: str = "seconds") -> DataFrame:
    """Only the clean points of :func:`standardize_uploads`."""
    return standardize_uploads(pings, uploads, time_unit).points
