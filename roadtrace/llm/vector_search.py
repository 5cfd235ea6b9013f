"""Approximate nearest neighbours with an inverted multi-index.

Each vector is cut in two halves and each half is assigned to its own nearest
centroid, so a few centroids make many cells. A query visits cells in the order
of the two halves' summed distances, found with a heap over pairs of centroids,
until it has gathered enough candidates; these are ranked on the original
vectors. How many are enough is measured: a bounded set of queries is answered
exactly over all rows first, and the reach is set so that the index finds the
wanted share of their neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, run_dir, write_table
from .corpus import map_batches
from .ngram_join import _by_part

FIT_ROWS = 20_000
PROBE_QUERIES = 128
CELL_ROWS = 200
MOST_CENTROIDS = 1024
BLOCK_ROWS = 16_384


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the vectors that can take part.

    Left out are null and zero vectors, those with null or non-finite
    components, and those whose length isn't the most frequent one.
    """
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head()
    return good.where(F.size("embedding") == (usual.n if usual else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy().reshape(len(column), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Approximate squared distances of every row of ``a`` to every row of ``b``."""
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def k_means(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids of a bounded sample; fewer if it has fewer distinct points."""
    rng = np.random.default_rng(1)
    points = np.unique(points, axis=0)
    centres = points[rng.permutation(len(points))[:k]]
    for _ in range(rounds):
        own = squared_distances(points, centres).argmin(1)
        counts = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(counts[:, None] > 0, total / np.maximum(counts, 1)[:, None], centres)
    return centres


def visit(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Non-empty cells in the order of summed half distances, with the candidates gathered so far."""
    rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap = [(left[rows[0]] + right[columns[0]], 0, 0)]
    gathered = 0
    while heap:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(right) + int(columns[j])
        if counts[cell]:
            gathered += int(counts[cell])
            yield cell, gathered
        if j + 1 < len(columns):
            heapq.heappush(heap, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (left[rows[i + 1]] + right[columns[0]], i + 1, 0))


class Codebooks:
    """The centroids of both halves."""

    def __init__(self, points: np.ndarray, k: int):
        self.half = max(1, points.shape[1] // 2)
        self.left = k_means(points[:, :self.half], k)
        self.right = k_means(points[:, self.half:], k)
        self.cells = len(self.left) * len(self.right)

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (squared_distances(points[:, :self.half], self.left),
                squared_distances(points[:, self.half:], self.right))

    def cell(self, points: np.ndarray) -> np.ndarray:
        left, right = self.distances(points)
        return left.argmin(1) * len(self.right) + right.argmin(1)


def _closest(query: np.ndarray, vectors: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest rows and their exact distances; equal ones by their smallest id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(1))
    if len(distance) > k:
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
    else:
        near = np.arange(len(distance))
    near = near[np.lexsort((first[near], distance[near]))][:k]
    return near, distance[near]


def _reach(index: DataFrame, sample: np.ndarray, books: Codebooks, counts: np.ndarray, k: int, recall: float) -> int:
    """Candidates that a query must gather to find the share ``recall`` of its ``k`` neighbours."""
    probes = sample[:PROBE_QUERIES]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, first = _matrix(batch.column(1)), batch.column(2).to_numpy()
            cells = batch.column(0).to_numpy()
            for i, probe in enumerate(probes):
                near, distance = _closest(probe, vectors, first, k)
                yield pa.record_batch([pa.array(np.full(len(near), i)), pa.array(distance),
                                       pa.array(first[near]), pa.array(cells[near])],
                                      ["probe", "distance", "first", "cell"])

    nearest = Window.partitionBy("probe").orderBy("distance", "first")
    found = (index.select("cell", "embedding", "first")
             .transform(map_batches, scan, "probe long, distance double, first long, cell long")
             .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).collect())
    wanted: dict[int, list[int]] = {}
    for row in found:
        wanted.setdefault(row.probe, []).append(row.cell)
    left, right = books.distances(probes)
    needed = []
    for i, cells in wanted.items():
        at = dict(visit(left[i], right[i], counts))
        needed += [at[c] for c in cells]
    return int(np.quantile(needed, recall, method="higher"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for every query but itself.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of numbers).
    ``score`` is the Euclidean distance of the original vectors; ties go to the
    smaller ``vec_id``, and all candidates return where there are no more than
    ``k``. :func:`usable` says which vectors take part; an empty table gives no
    rows. Other columns are ignored. A ``vec_id`` that repeats is found once,
    by its nearest vector, and never for itself.

    Equal vectors are indexed once, with as many of their smallest ids as a
    result can hold. The codebooks are fitted on ``FIT_ROWS`` vectors at
    most; every vector is indexed. Large cells are compared in blocks.
    """
    path = run_dir(vectors.sparkSession, "vector-search")
    asked = write_table(usable(queries).distinct().withColumnRenamed("vec_id", "query_id").withColumn(
        "asked", F.xxhash64("embedding")), f"{path}/queries")
    # A query may come upon all vectors of its own id before others: one, unless the id repeats.
    own_vectors = asked.groupBy("query_id").count().agg(F.max("count")).head()[0] or 1
    reachable = k + own_vectors
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = write_table(
        usable(vectors).withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= reachable)
        .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .withColumn("first", F.col("ids")[0]), f"{path}/distinct")
    total = distinct.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("first"), "first").limit(FIT_ROWS)
                       .select("embedding").collect()])
    books = Codebooks(sample, min(MOST_CENTROIDS, max(2, round((total / CELL_ROWS) ** 0.5))))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(books.cell(_matrix(batch.column(0)))), *batch.columns],
                                  ["cell", "embedding", "ids", "first"])

    index = write_table(distinct.select("embedding", "ids", "first").transform(
        map_batches, assign, "cell long, embedding array<double>, ids array<long>, first long"), f"{path}/index")
    cells = write_table(index.groupBy("cell").agg(F.count("*").alias("rows")), f"{path}/cells")
    counts = np.zeros(books.cells, np.int64)
    for row in cells.collect():
        counts[row.cell] = row.rows
    reach = _reach(index, sample, books, counts, reachable, recall)
    blocks = -(-counts // BLOCK_ROWS)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1))
            left, right = books.distances(points)
            row, part = [], []
            for i in range(len(points)):
                for cell, gathered in visit(left[i], right[i], counts):
                    row += [i] * int(blocks[cell])
                    part += [cell * 1_000_000 + b for b in range(blocks[cell])]
                    if gathered >= reach:
                        break
            yield pa.record_batch([pa.array(part, pa.int64()), *(c.take(pa.array(row, pa.int64())) for c in batch.columns)],
                                  ["part", "asked", "embedding"])

    routed = asked.dropDuplicates(["asked"]).select("asked", "embedding").transform(
        map_batches, route, "part long, asked long, embedding array<double>")
    large = cells.where(F.col("rows") > BLOCK_ROWS).withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS))
    block_of = F.pmod(F.xxhash64("first"), F.coalesce("blocks", F.lit(1)))
    held = index.join(broadcast_if_small(large), "cell", "left").select((F.col("cell") * 1_000_000 + block_of).alias("part"), F.lit(None).cast("long").alias("asked"),
                        "embedding", "ids", "first")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_part(batches):
            asked_ = group.column("asked")
            n = asked_.null_count
            if not n or n == len(group):
                continue
            points = _matrix(group.column("embedding"))
            first = group.column("first").slice(0, n).to_numpy()
            ids = group.column("ids").slice(0, n)
            rows, query, score = [], [], []
            for i, q in enumerate(asked_.slice(n).to_pylist()):
                near, distance = _closest(points[n + i], points[:n], first, reachable)
                rows += near.tolist()
                query += [q] * len(near)
                score += distance.tolist()
            yield pa.record_batch([pa.array(query, pa.int64()), pa.array(score, pa.float64()),
                                   ids.take(pa.array(rows, pa.int64())).combine_chunks()], ["asked", "score", "ids"])

    together = held.unionByName(routed, allowMissingColumns=True).select("part", "asked", "embedding", "ids", "first")
    found = (together.repartition("part").sortWithinPartitions("part", F.col("asked").asc_nulls_first())
             .transform(map_batches, compare, "asked long, score double, ids array<long>")
             .select("asked", "score", F.explode("ids").alias("vec_id")))
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    kept = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reachable).drop("rank")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.select("query_id", "asked").join(kept, "asked").where("vec_id != query_id")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
