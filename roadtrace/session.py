"""Session helpers: building a session, finding the shared work folder, size checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "roadtrace") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on."""
    return (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    On a local master with no folder configured a fresh temporary folder is
    registered; on a cluster the setting is required, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadtrace-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/roadtrace/{job}-{uuid.uuid4().hex[:12]}"


# Has Spark delete a query's shuffle files when it ends; otherwise they stay until the JVM collects their plan.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, cutting the lineage.

    The write's shuffle files are deleted with it, as only the table is read from then on.
    Without a ``compression`` the session's codec is used.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.mode(mode).parquet(path, compression=compression)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, before)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest estimated size of a side that is broadcast (bytes); override with this session setting.
BROADCAST_BYTES_SETTING = "roadtrace.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def _field_bytes(dt: T.DataType) -> int:
    if isinstance(dt, T.StructType):
        return sum(_field_bytes(f.dataType) for f in dt.fields) + 8
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return 128
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return 32
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, (T.BooleanType, T.ByteType, T.ShortType)):
        return 2
    return 8


def estimated_row_bytes(df: DataFrame) -> int:
    """A rough upper estimate of one row's size in memory, from the schema."""
    return _field_bytes(df.schema) + 16


def broadcast_budget(spark: SparkSession) -> int:
    """Bytes a broadcast side may take: the session setting, else the default."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """Whether ``df`` (``rows`` rows, counted when not given) fits the broadcast budget."""
    n = df.count() if rows is None else rows
    return n * estimated_row_bytes(df) <= broadcast_budget(df.sparkSession)


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking its size against the broadcast budget.

    Larger inputs are returned as they are, so the join falls back to a
    shuffle join that adaptive execution can split when keys are skewed.
    """
    if fits_broadcast(df, rows):
        return F.broadcast(df)
    return df
