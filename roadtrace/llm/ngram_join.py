"""Similarity join on word n-grams by chosen paths.

Every text becomes the set of its word 5-grams. Two texts link when the
Jaccard similarity of their sets reaches the threshold. To find such pairs
without comparing all, the join splits the collection again and again on
sampled shared tokens: a bucket picks one or two of a set's sampled tokens and
passes the set on to the buckets of those, so similar sets tend to stay
together while others part. Buckets that are small enough are compared by
brute force. One run misses some pairs; independent runs repeat until the
target recall at the threshold is reached.

Sets are sampled as min-wise hashes: two sets agree on each with a probability
equal to their similarity. What the buckets find is then checked on the full
sets, so every link that is returned is exact. Groups that outgrow one task are
compared in blocks, and only counts and spanning links leave a task, never all
the pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, run_dir, write_table
from .components import components
from .corpus import map_batches, map_texts, texts

SAMPLED = 128
# The part of all permitted misses that may come from comparing samples before full sets.
SAMPLE_MISSES = 0.1
BUCKET_ROWS = 256
BLOCK_ROWS = 4096
BLOCK_GRAMS = 1_000_000

_RNG = np.random.default_rng(20240607)
_FACTOR = _RNG.integers(1 << 31, size=SAMPLED, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RNG.integers(1 << 32, size=SAMPLED, dtype=np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_grams(text: str, n: int = 5) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the text's word n-grams, in lower case.

    A text of fewer than ``n`` words has one gram of all its words, an empty
    one has none.
    """
    words = np.fromiter(map(crc32, text.lower().encode("utf-8", "replace").split()), np.uint64)
    if not len(words):
        return np.empty(0, np.uint32)
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = mixed(grams + words[i:len(words) - n + 1 + i] + np.uint64(1))
    return np.unique((grams >> np.uint64(32)).astype(np.uint32))


def sample(grams: np.ndarray) -> np.ndarray:
    """``SAMPLED`` min-wise hashes of a set, 16 bits of each."""
    low = np.full(SAMPLED, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(grams), 1024):
        np.minimum(low, (grams[i:i + 1024, None] * _FACTOR + _SHIFT).min(axis=0), out=low)
    return low.astype("<u2")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, same, size, sampled, grams``; texts with the same grams share ``same``."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in texts(batch.column(1)):
            grams = word_grams(text, n)
            where = np.arange(len(grams), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            same = int(mixed(grams.astype(np.uint64) ^ where).sum(dtype=np.uint64).view(np.int64))
            rows.append((same, len(grams), sample(grams).tobytes(), grams.tobytes()))
        same, size, sampled, grams = zip(*rows)
        return pa.record_batch([batch.column(0), pa.array(same, pa.int64()), pa.array(size, pa.int32()),
                                pa.array(sampled, pa.binary()), pa.array(grams, pa.binary())],
                               ["doc_id", "same", "size", "sampled", "grams"])
    return map_texts(docs, ["doc_id", "text"],
                     "doc_id long, same long, size int, sampled binary, grams binary", convert)


def _agreement(threshold: float) -> np.ndarray:
    """The probability of each number of agreeing hashes, from 0 to ``SAMPLED``, right at the threshold."""
    return np.array([math.comb(SAMPLED, k) * threshold ** k * (1 - threshold) ** (SAMPLED - k)
                     for k in range(SAMPLED + 1)])


def least_agreeing(threshold: float, recall: float) -> int:
    """How many hashes must agree for a pair to be checked on the full sets."""
    return int(np.searchsorted(np.cumsum(_agreement(threshold)), (1 - recall) * SAMPLE_MISSES, side="right"))


def runs_needed(threshold: float, depth: int, recall: float) -> int:
    """Runs until a pair right at the threshold is found with probability ``recall``.

    All runs draw from the same hashes, so they are independent only for a given number of agreeing ones. Pairs
    with too few of these for the full check are lost in every run.
    """
    if recall >= 1:
        raise ValueError("recall must be below 1")
    least = least_agreeing(threshold, recall)
    chance = _agreement(threshold)
    agree = np.arange(least, SAMPLED + 1) / SAMPLED
    kept, spare = np.ones(len(agree)), 1 / threshold - 1
    for _ in range(depth):
        lost = 1 - agree * kept
        kept = 1 - (1 - spare) * lost - spare * lost ** 2
    runs = 1
    while chance[:least].sum() + (chance[least:] * (1 - kept) ** runs).sum() > 1 - recall:
        runs += 1
    return runs


def chosen_paths(sampled: np.ndarray, runs: int, depth: int, threshold: float
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the paths of ``depth`` buckets that each takes, over all runs.

    A bucket passes every set on to one bucket, and with a chance of
    1/threshold - 1 to a second, so on average a pair at the threshold stays
    together in one of them at every step.
    """
    spare = np.uint64(int((1 / threshold - 1) * 2 ** 32))
    row = np.tile(np.arange(len(sampled)), runs)
    at = mixed(np.repeat(np.arange(1, runs + 1, dtype=np.uint64), len(sampled)))
    steps: list[np.ndarray] = []
    for _ in range(depth):
        twice = np.flatnonzero((mixed(at) >> np.uint64(32)) < spare)
        choice = np.concatenate([at, mixed(at[twice] + np.uint64(1))])
        back = np.concatenate([np.arange(len(row)), twice])
        row = row[back]
        token = (mixed(choice + np.uint64(2)) % np.uint64(SAMPLED)).astype(np.int64)
        at = mixed(choice ^ mixed((token.astype(np.uint64) << np.uint64(16)) | sampled[row, token]))
        steps = [s[back] for s in steps] + [at]
    return row, np.stack(steps, axis=1).view(np.int64)


def _buckets(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``bucket, id``: the first small enough bucket on every path of every set."""
    total = sets.count()
    depth = max(3, math.ceil(math.log2(total + 1) / 6))
    runs = runs_needed(threshold, depth, recall)

    def walk(batch: pa.RecordBatch) -> pa.RecordBatch:
        sampled = np.stack([np.frombuffer(s.as_py(), "<u2") for s in batch.column(1)])
        row, steps = chosen_paths(sampled, runs, depth, threshold)
        return pa.record_batch([batch.column(0).take(pa.array(row)),
                                *(pa.array(steps[:, i]) for i in range(depth))],
                               ["id", *(f"step{i}" for i in range(depth))])

    schema = ", ".join(["id long", *(f"step{i} long" for i in range(depth))])
    path = run_dir(sets.sparkSession, "paths")
    open_ = write_table(map_texts(sets, ["id", "sampled"], schema, walk), f"{path}/steps")
    done = []
    for i in range(depth):
        step = f"step{i}"
        sizes = open_.groupBy(step).agg(F.count("*").alias("n")).where("n > 1")
        large = sizes.where(F.col("n") > BUCKET_ROWS).select(step)
        if i < depth - 1:
            done.append(open_.join(sizes.where(F.col("n") <= BUCKET_ROWS).select(step), step, "left_semi")
                        .select(F.col(step).alias("bucket"), "id"))
            open_ = open_.join(broadcast_if_small(large), step, "left_semi")
        else:
            done.append(open_.join(sizes.select(step), step, "left_semi")
                        .select(F.col(step).alias("bucket"), "id"))
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return write_table(out.distinct(), f"{path}/buckets")


def _in_blocks(members: DataFrame, group: str, weight, limit: int) -> DataFrame:
    """Deal each group to tasks: ``part, side`` beside the row.

    A group up to ``limit`` in weight is one part. A larger one is cut into
    blocks and every pair of blocks is a part, in which only rows of different
    sides meet; so no task holds more than two blocks, whatever the group.
    """
    large = (members.groupBy(group).agg(F.sum(weight).alias("_w")).where(F.col("_w") > limit)
             .select(group, F.ceil(F.col("_w") / limit).cast("int").alias("_blocks")))
    dealt = members.join(broadcast_if_small(large), group, "left").withColumn(
        "_own", F.when(F.col("_blocks").isNotNull(), F.expr("cast(pmod(xxhash64(id), _blocks) as int)")))
    pairs = F.expr("""
        if(_blocks is null, array(struct(0 as i, 0 as j)),
           transform(sequence(0, _blocks - 1), o -> struct(least(o, _own) as i, greatest(o, _own) as j)))""")
    return (dealt.withColumn("_pair", F.explode(pairs))
            .withColumn("part", F.xxhash64(group, "_pair.i", "_pair.j"))
            .withColumn("side", F.expr("if(_blocks is null or _pair.i = _pair.j, 0, if(_own = _pair.i, 1, 2))"))
            .drop("_blocks", "_own", "_pair"))


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part together, from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            if end == start:
                continue
            if held and held[-1].column(0)[0].as_py() != part[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _roots(n: int, near: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """Smallest linked row for every row, from rows and the later rows near each."""
    root = np.arange(n)
    for i, others in near:
        if len(others):
            joined = np.unique(np.append(root[others], root[i]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    return root


def _near_samples(buckets: DataFrame, least: int) -> DataFrame:
    """``a, b``: spanning links of the sets in each bucket whose samples agree in ``least`` hashes or more."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_part(batches):
            ids = group.column("id").to_numpy()
            side = group.column("side").to_numpy()
            sampled = np.stack([np.frombuffer(s.as_py(), "<u2") for s in group.column("sampled")])

            def near():
                for i in range(len(ids) - 1):
                    same = np.count_nonzero(sampled[i + 1:] == sampled[i], axis=1) >= least
                    if side[i]:
                        same &= side[i + 1:] != side[i]
                    yield i, np.flatnonzero(same) + i + 1

            root = _roots(len(ids), near())
            linked = np.flatnonzero(root != np.arange(len(ids)))
            if len(linked):
                yield pa.record_batch([pa.array(ids[root[linked]]), pa.array(ids[linked])], ["a", "b"])

    return (buckets.select("part", "id", "side", "sampled").repartition("part")
            .sortWithinPartitions("part").transform(map_batches, compare, "a long, b long").distinct())


def exact_links(grams: list[np.ndarray], threshold: float, side: np.ndarray
                ) -> Iterator[tuple[int, np.ndarray]]:
    """For every set, the later ones (of the other side, if it has one) at the threshold or above."""
    size = np.array([len(g) for g in grams])
    if len(grams) == 2:
        both = len(np.intersect1d(*grams, assume_unique=True))
        meet = side[0] == 0 or side[0] != side[1]
        yield 0, np.array([1] if meet and both / (size.sum() - both) >= threshold else [], int)
        return
    _, code = np.unique(np.concatenate(grams), return_inverse=True)
    start = np.concatenate([[0], np.cumsum(size)])
    here = np.zeros(code.max() + 1, bool)
    for i in range(len(grams) - 1):
        own = code[start[i]:start[i + 1]]
        here[own] = True
        both = np.add.reduceat(here[code[start[i + 1]:]], start[i + 1:-1] - start[i + 1], dtype=np.int64)
        here[own] = False
        fit = both / (size[i] + size[i + 1:] - both) >= threshold
        if side[i]:
            fit &= side[i + 1:] != side[i]
        yield i, np.flatnonzero(fit) + i + 1


def _exact(members: DataFrame, threshold: float) -> DataFrame:
    """``id, root, links``: a spanning link and the weighted links of every set that has any."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_part(batches):
            if len(group) < 2:
                continue
            ids = group.column("id").to_numpy()
            copies = group.column("copies").to_numpy()
            grams = [np.frombuffer(g.as_py(), np.uint32) for g in group.column("grams")]
            links = np.zeros(len(ids), np.int64)

            def near():
                for i, others in exact_links(grams, threshold, group.column("side").to_numpy()):
                    links[i] += copies[others].sum()
                    links[others] += copies[i]
                    yield i, others

            root = _roots(len(ids), near())
            kept = np.flatnonzero(links)
            if len(kept):
                yield pa.record_batch([pa.array(ids[kept]), pa.array(ids[root[kept]]),
                                       pa.array(links[kept])], ["id", "root", "links"])

    return (members.select("part", "id", "side", "copies", "grams").repartition("part")
            .sortWithinPartitions("part").transform(map_batches, compare, "id long, root long, links long"))


def ngram_join(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Join the texts of ``docs`` (``doc_id`` long, ``text``) with themselves.

    Returns one row per ``doc_id``: ``class_id``, the smallest id among all
    that it reaches over links, and ``links``, the number of other documents
    whose n-gram sets have a Jaccard similarity of ``threshold`` or more with
    its own. Copies count as links but are compared once. Null texts count as
    empty, and empty texts as copies of each other. Of rows that repeat a
    doc_id with different texts, each is compared; the row that stands for
    them has the smallest class and the most links. Rows without a doc_id have
    no result, and :func:`keep_one` keeps them. Other columns are ignored;
    an empty table gives an empty result.
    """
    path = run_dir(docs.sparkSession, "ngram-join")
    sets = write_table(_sets(docs.where("doc_id is not null"), n), f"{path}/sets")
    copies = write_table(sets.groupBy("same", "size").agg(
        F.min("doc_id").alias("id"), F.count_distinct("doc_id").alias("copies")), f"{path}/copies")
    first = copies.where("size > 0").select("same", F.col("id").alias("doc_id"), "copies")
    distinct = write_table(
        sets.join(first, ["same", "doc_id"]).dropDuplicates(["same", "doc_id"])
        .select(F.xxhash64("same", "doc_id").alias("id"), "same", "copies", "sampled", "grams"), f"{path}/distinct")
    buckets = _buckets(distinct, threshold, recall)
    sampled = buckets.join(distinct.select("id", "sampled"), "id")
    near = _near_samples(_in_blocks(sampled, "bucket", F.lit(1), BLOCK_ROWS),
                         least_agreeing(threshold, recall))
    groups = write_table(components(near), f"{path}/groups")
    members = distinct.select("id", "copies", "grams").join(broadcast_if_small(groups), "id")
    found = write_table(_exact(_in_blocks(members, "component", F.length("grams") / 4, BLOCK_GRAMS), threshold),
                        f"{path}/links")
    classes = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (distinct.select("id", "same").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id")
              .join(classes, "id", "left"))
    per_set = (copies.select("same", "size", "copies", F.col("id").alias("first"))
               .join(linked.select("same", "component", "links"), "same", "left"))
    # The class is named by its smallest document.
    named = per_set.where("component is not null").groupBy("component").agg(F.min("first").alias("class_id"))
    per_set = per_set.join(named, "component", "left").select(
        "same", "size", F.coalesce("class_id", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (sets.select("doc_id", "same", "size").join(per_set, ["same", "size"])
            .groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("links").alias("links")))


def keep_one(docs: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows of ``docs`` without all but one document of every class of :func:`ngram_join`.

    The document with the smallest id stays. Of rows that repeat a doc_id one
    stays, the first by text; rows without a doc_id all stay.
    """
    others = joined.where("doc_id != class_id").select("doc_id")
    kept = docs.join(broadcast_if_small(others), "doc_id", "left_anti")
    repeated = write_table(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
                           .select("doc_id"), run_dir(docs.sparkSession, "repeated"))
    if repeated.isEmpty():
        return kept
    first = Window.partitionBy("doc_id").orderBy("text")
    once = (kept.join(repeated, "doc_id", "left_semi").select(F.struct("*").alias("row"), "doc_id", "text")
            .withColumn("place", F.row_number().over(first)).where("place = 1").select("row.*"))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)
