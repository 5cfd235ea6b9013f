"""Shared stages of the jobs: standardized points, the road network, matched points.

Every job reads a folder of input tables. The expensive stages are written
once per session as Parquet tables under the cluster's shared folder
(``spark.checkpoint.dir``) and read back, which both cuts their lineage (an
executor lost later recomputes from the written table, not from the raw
pings) and lets later jobs of the same session reuse them. A stage is reused
only for the same input folder, unchanged input files and the same
parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import matching, network, standardize, trajectory
from ..session import run_dir, write_table
from ..sources.tables import read_table

_CACHE: dict[tuple, DataFrame] = {}
# Points are matched in shares of whole trajectories, at most so many and of at least so many points on average.
MOST_SHARES = 4
SHARE_POINTS = 1_000_000


def _signature(spark: SparkSession, tables_dir: str) -> tuple:
    """Paths, sizes and modification times of all files below the folder, wherever it is stored."""
    path = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    store = path.getFileSystem(spark._jsc.sc().hadoopConfiguration())
    files, found = store.listFiles(path, True), []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def clear_cache() -> None:
    """Forget reused stages (the written tables stay where they are)."""
    _CACHE.clear()


@dataclass
class Context:
    """The stages of one input folder in one session."""

    spark: SparkSession
    tables_dir: str
    reuse: bool = True
    time_unit: str = "seconds"
    _sig: tuple = field(default=(), init=False)

    def __post_init__(self) -> None:
        self._sig = _signature(self.spark, self.tables_dir)
        # Results are instants rendered and compared in UTC; text times are read as UTC.
        if self.spark.conf.get("spark.sql.session.timeZone") != "UTC":
            self.spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def _stage(self, name: str, params: tuple, build) -> DataFrame:
        key = (self.spark.sparkContext.applicationId, self._sig, name, params)
        if self.reuse and key in _CACHE:
            return _CACHE[key]
        df = build()
        if self.reuse:
            _CACHE[key] = df
        return df

    # -- ingest ---------------------------------------------------------------

    def standardized(self) -> standardize.Standardized:
        """Clean points, quarantine and per-upload counts.

        Pings are scanned once: every row is staged with its reason and written
        as it comes, and points and quarantine are reads of one table by status
        (a folder per status would have every task sort its rows first); the
        per-upload counts are written beside it.
        """
        def build():
            pings = self.table("pings")
            staged = standardize.stage_uploads(pings, self.table("uploads"), self.time_unit)
            # Only the quarantine needs the raw values.
            rejected = F.col("status") == "rejected"
            staged = staged.withColumns({c: F.when(rejected, F.col(c)) for c in pings.columns if c != "upload_id"})
            base = run_dir(self.spark, "standardize")
            st = standardize.split_staged(write_table(staged, f"{base}/staged", compression="zstd"), pings.columns)
            return standardize.Standardized(st.points, st.rejected,
                                            write_table(st.summary, f"{base}/summary"))
        return self._stage("standardized", (self.time_unit,), build)

    def points(self) -> DataFrame:
        """Standardized points: traj_id, timestamp, latitude, longitude, upload_id."""
        return self.standardized().points

    # -- road network -----------------------------------------------------------

    def network(self) -> tuple[DataFrame, DataFrame]:
        """Deduplicated nodes and the directed drivable edges, both written once."""
        def build():
            nodes, edges = network.build_road_network(self.table("osm_nodes"),
                                                      self.table("osm_ways"))
            base = run_dir(self.spark, "network")
            return (write_table(nodes, f"{base}/nodes", compression="zstd"),
                    write_table(edges, f"{base}/edges", compression="zstd"))
        return self._stage("network", (), build)

    def edges(self) -> DataFrame:
        return self.network()[1]

    # -- matching -----------------------------------------------------------------

    def matched(self, metric: str = "km") -> DataFrame:
        """The matched-point record of every point, written so aggregation can rerun.

        Keeps ``latitude``, ``longitude`` and ``upload_id`` beside the record.
        One share of the trajectories is matched after the other, so that only
        one share's shuffled and looked-up rows take disk at a time.
        """
        def build():
            base, points, edges = run_dir(self.spark, "matched"), self.points(), self.edges()
            shares = min(MOST_SHARES, 1 + points.count() // SHARE_POINTS)
            for share in range(shares):
                own = points.filter(F.pmod(F.xxhash64("traj_id"), F.lit(shares)) == share)
                looked_up = f"{base}/looked-up-{share}"
                m = matching.match_points(trajectory.with_point_speed(own), edges, metric=metric, work_dir=looked_up)
                matched = write_table(m, f"{base}/matched", mode="append", compression="zstd")
                # The looked-up rows were written just now, for this share alone.
                made = self.spark._jvm.org.apache.hadoop.fs.Path(looked_up)
                made.getFileSystem(self.spark._jsc.sc().hadoopConfiguration()).delete(made, True)
            return matched
        return self._stage("matched", (metric, self.time_unit), build)

    def nearest(self, max_dist_m: float | None = None) -> DataFrame:
        """Each point's nearest edge: ``traj_id, timestamp, latitude, longitude, u, v, k, dist_km``.

        Without a cut-off this is a projection of :meth:`matched`, so points are
        matched once per session.
        """
        if max_dist_m is None:
            return self.matched().select("traj_id", "timestamp", "latitude", "longitude",
                                         "u", "v", "k", F.col("dist").alias("dist_km"))

        def build():
            m = matching.nearest_edge(self.points(), self.edges(), max_dist_m=max_dist_m)
            return write_table(m, f"{run_dir(self.spark, 'nearest')}/nearest")
        return self._stage("nearest", (max_dist_m,), build)
