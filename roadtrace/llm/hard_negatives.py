"""Hard negatives: vectors of another label that are nearly as close to an anchor as those of its own.

Scores are exact integer products, computed for several candidates at once
(Kronecker substitution): the candidates' components are shifted to be
non-negative and put into separate fields of one wide integer, each anchor
component is multiplied with it once, and the sum holds every candidate's
product in its own field. The wide integers stay below 2**53, where the
processor's fast matrix product is exact on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .corpus import map_batches
from .integer_vectors import exact_type, matrix, whole_vectors

# Vectors that a task holds at a time, and the scores it computes at a time.
BLOCK_ROWS = 1 << 17
CHUNK_SCORES = 1 << 21


class Packing(NamedTuple):
    """Widths of the packed integers: bits per field, fields, the shift of candidates, and the number type."""

    bits: int
    fields: int
    shift: int
    dtype: type


def packing(width: int, largest: int) -> Packing:
    """Fields wide enough for any product of two vectors with components up to ``largest``.

    Vectors too large for two fields in fast arithmetic are multiplied one by one.
    """
    bits = (2 * width * largest * largest).bit_length() + 1
    return Packing(bits, max(1, 53 // bits), largest, exact_type(1 << bits) if bits > 53 else np.float64)


def pack_candidates(points: np.ndarray, how: Packing) -> np.ndarray:
    """``components x packed`` integers; candidate ``i`` is in field ``i // packed``, column ``i % packed``."""
    columns = -(-len(points) // how.fields)
    shifted = np.zeros((columns * how.fields, points.shape[1]), np.int64)
    shifted[:len(points)] = points + how.shift
    wide = np.zeros((columns, points.shape[1]), np.int64)
    for field in range(how.fields):
        wide += shifted[field * columns:(field + 1) * columns] << (field * how.bits)
    return np.ascontiguousarray(wide.T.astype(how.dtype))


def exact_scores(anchors: np.ndarray, wide: np.ndarray, candidates: int, how: Packing) -> np.ndarray:
    """Products of every anchor with every packed candidate."""
    # Products can be negative; half a field is added to each so that none borrows from the next.
    half = 1 << (how.bits - 1)
    total = (anchors.astype(how.dtype) @ wide).astype(np.int64) + sum(half << (f * how.bits) for f in range(how.fields))
    mask = (1 << how.bits) - 1
    fields = [(total >> (f * how.bits)) & mask for f in range(how.fields)]
    offset = half + how.shift * anchors.sum(1)
    return np.concatenate(fields, axis=1)[:, :candidates] - offset[:, None]


def highest(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, highest first; ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > n:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return at[np.lexsort((ids[at], -scores[at]))][:n]


Pick = Callable[[np.ndarray, "Block", dict], Iterator[tuple[int, np.ndarray]]]


class Block(NamedTuple):
    """Candidates of one block, sorted by label."""

    ids: np.ndarray
    labels: np.ndarray
    wide: np.ndarray

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


def _load(held: list[pa.RecordBatch], how: Packing) -> Block:
    rows = pa.Table.from_batches(held)
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    order = np.lexsort((ids, labels))
    return Block(ids[order], labels[order], pack_candidates(matrix(rows.column("whole"))[order], how))


def _score_blocks(candidates: DataFrame, anchors: DataFrame, blocks: int, how: Packing, pick: Pick) -> DataFrame:
    """``anchor_id, slot, score, vec_id``: what ``pick`` chooses among each block's scores of each anchor.

    Candidates are dealt to blocks by their ids and stay there; the much fewer
    anchors visit every block and stream past the candidates held.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number, block = None, None
        for batch in batches:
            part = batch.column(0).to_numpy()
            asks = batch.column(1).to_numpy()
            change = np.flatnonzero((part[1:] != part[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *change], [*change, len(part)]):
                if start == end:
                    continue
                piece = batch.slice(start, end - start)
                if part[start] != number:
                    number, held, block = part[start], [], None
                if not asks[start]:
                    held.append(piece)
                    continue
                if block is None and held:
                    block, held = _load(held, how), []
                if block is not None:
                    yield from ask(piece, block)

    def ask(asking: pa.RecordBatch, block: Block) -> Iterator[pa.RecordBatch]:
        points = matrix(asking.column(4))
        rows = asking.select(["vec_id", "label", "wanted"]).to_pylist()
        step = max(1, CHUNK_SCORES // len(block.ids))
        for at in range(0, len(points), step):
            scores = exact_scores(points[at:at + step], block.wide, len(block.ids), how)
            anchor, slot, score_, near = [], [], [], []
            for row, own in zip(rows[at:at + step], scores):
                for number, chosen in pick(own, block, row):
                    anchor += [row["vec_id"]] * len(chosen)
                    slot += [number] * len(chosen)
                    score_ += own[chosen].tolist()
                    near += block.ids[chosen].tolist()
            yield pa.record_batch([pa.array(anchor, pa.int64()), pa.array(slot, pa.int32()),
                                   pa.array(score_, pa.int64()), pa.array(near, pa.int64())],
                                  ["anchor_id", "slot", "score", "vec_id"])

    columns = ["block", "asks", "vec_id", "label", "whole", "wanted"]
    dealt = candidates.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"),
                              "vec_id", "label", "whole", F.lit(None).cast("array<long>").alias("wanted"))
    visiting = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"),
                              "vec_id", "label", "whole", "wanted")
    return (dealt.union(visiting).select(columns).repartition(blocks, "block").sortWithinPartitions("block", "asks")
            .transform(map_batches, score, "anchor_id long, slot int, score long, vec_id long"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest_share: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id``, ``label`` (whole numbers) and ``embedding``.
    A score is the integer product of two vectors scaled by ``scale``. For each
    anchor, its ``positives`` best others of the same label are taken, and for
    each of these the ``negatives`` best vectors of other labels that score
    between ``lowest`` and ``highest_share`` percent of it; ties go to the
    smaller ``vec_id``. All are returned where there are fewer.

    Rows without a label, and vectors that :func:`~.integer_vectors.whole_vectors`
    leaves out, take no part. A vec_id that repeats among the anchors asks once
    (with its smallest label and vector); among the others, rows that repeat
    one count each, but never for the anchor of that id. No rows in, no rows out.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "hard-negatives")
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows, width, largest, count = whole_vectors(vectors.where(known), scale, ("vec_id", "label"))
    asking, own_width, own_largest, _ = whole_vectors(anchors.where(known), scale, ("vec_id", "label"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not width or own_width != width:
        return spark.createDataFrame([], schema)
    how = packing(width, max(largest, own_largest, 1))
    flat = [F.col("kept.vec_id").cast("long").alias("vec_id"), F.col("kept.label").cast("long").alias("label"), "whole"]
    rows = write_table(rows.select(*flat), f"{path}/vectors")
    asking = write_table(asking.select(*flat).groupBy("vec_id").agg(F.min(F.struct("label", "whole")).alias("r"))
                         .select("vec_id", "r.*"), f"{path}/anchors")
    blocks = max(-(-count // BLOCK_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // 4096)))

    def pick_positives(scores: np.ndarray, block: Block, anchor: dict) -> Iterator[tuple[int, np.ndarray]]:
        same = block.same_label(anchor["label"])
        others = np.flatnonzero(block.ids[same] != anchor["vec_id"]) + same.start
        yield 0, others[highest(scores[others], block.ids[others], positives)]

    def pick_negatives(scores: np.ndarray, block: Block, anchor: dict) -> Iterator[tuple[int, np.ndarray]]:
        same = block.same_label(anchor["label"])
        top = max(anchor["wanted"]) * highest_share // 100
        others = np.flatnonzero(scores <= top)
        others = others[((others < same.start) | (others >= same.stop)) & (block.ids[others] != anchor["vec_id"])]
        found = scores[others]
        for slot, positive in enumerate(anchor["wanted"]):
            fits = np.flatnonzero((100 * found <= highest_share * positive) & (100 * found >= lowest * positive))
            yield slot, others[fits[highest(found[fits], block.ids[others[fits]], negatives)]]

    def best(found: DataFrame, n: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    no_wish = F.lit(None).cast("array<long>").alias("wanted")
    near = write_table(best(_score_blocks(rows, asking.select("*", no_wish), blocks, how, pick_positives), positives)
                       .select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                               F.col("score").alias("positive_score")), f"{path}/positives")
    wishes = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("slot", "positive_score"))), lambda p: p["positive_score"]).alias("wanted"))
    found = best(_score_blocks(rows, asking.join(wishes, "vec_id"), blocks, how, pick_negatives), negatives)
    return found.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
