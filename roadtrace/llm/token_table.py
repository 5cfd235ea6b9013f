"""Documents as a table of token ids: frequency-ranked, in a byte-aligned variable-length code.

The table is a folder with three Parquet tables:

- ``ids``: one row per document, in ascending document id over shards 0, 1,
  ...; ``control`` holds two bits per id (its length in bytes, less one; four
  ids to a byte, lowest bits first) and ``data`` the ids' bytes, lowest first.
- ``ranks``: the token of every rank. Coded ids are ranks by frequency over
  the whole table, so nearly all take one or two bytes.
- ``shards``: how many documents and ids each shard holds.

Keeping control bytes apart from data lets a reader find all lengths of a
document with one table lookup per control byte and no branches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .corpus import map_batches, map_texts, shard_bounds, texts
from .token_encoder import encoder

SHARD_BYTES = 64 << 20
# Lengths of the four ids that each control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3).astype(np.uint8) + 1


def pack(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ids below 2**32."""
    ids = np.ascontiguousarray(ids, "<u4")
    size = ((ids > 0xFF).view(np.uint8) + (ids > 0xFFFF).view(np.uint8)
            + (ids > 0xFFFFFF).view(np.uint8))
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = size
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4, dtype=np.uint8) <= size[:, None]
    return control.astype(np.uint8).tobytes(), ids.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids behind :func:`pack`'s bytes."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4, dtype=np.uint8) < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids``: the packed token ids of every whole text; a null text has none."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = encoder(tokenizer).encode
        return pa.record_batch([batch.column(0), pa.array(map(encode, texts(batch.column(1))),
                                                          pa.binary())], ["doc_id", "ids"])
    return map_texts(docs, ["doc_id", "text"], "doc_id long, ids binary", convert)


def _token_counts(encoded: DataFrame, dtype: str) -> dict[int, int]:
    """How often each token occurs; at most one row per token of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["token", "n"])
    counts = encoded.select("ids").transform(map_batches, count, "token long, n long")
    return {r.token: r.n for r in counts.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 0) -> None:
    """Encode every whole text and write the table to ``path``, a new folder.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. A
    null or empty text has only the end id, which closes every document unless
    ``end_id`` is None. Rows that repeat a doc_id are all kept, next to each
    other, and those without one come first. An empty table gives an empty one. Each shard is one range of
    document ids and is written by one task in document order; the ids are
    coded before that shuffle, so it moves about one and a half bytes per
    token and the texts stay where they are.
    """
    spark = docs.sparkSession
    staged = run_dir(spark, "token-ids")
    encode_documents(docs, tokenizer).write.option("compression", "zstd").parquet(staged)
    encoded = spark.read.parquet(staged)
    dtype = encoder(tokenizer).dtype.str
    counts = _token_counts(encoded, dtype)
    total, documents = encoded.agg(F.sum(F.length("ids")), F.count("*")).head()
    if end_id is not None and documents:
        counts[end_id] = counts.get(end_id, 0) + documents
    tokens = np.array(sorted(counts, key=lambda t: (-counts[t], t)), np.int64)
    rank = np.zeros(int(tokens.max(initial=0)) + 1, np.uint32)
    rank[tokens] = np.arange(len(tokens), dtype=np.uint32)
    end = b"" if end_id is None else np.array([end_id], dtype).tobytes()
    bounds = np.array(shard_bounds(encoded, "doc_id", max(
        (total or 0) // SHARD_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))))

    def code(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for ids in batch.column(1):
            ids = np.frombuffer(ids.as_py() + end, dtype)
            rows.append((len(ids), *pack(rank[ids])))
        n, control, data = zip(*rows)
        place = pc.fill_null(batch.column(0), np.iinfo(np.int64).min).to_numpy()
        shard = np.searchsorted(bounds, place, "right").astype(np.int32)
        return pa.record_batch(
            [pa.array(shard), batch.column(0), pa.array(n, pa.int64()),
             pa.array(control, pa.binary()), pa.array(data, pa.binary())],
            ["shard", "doc_id", "n_tokens", "control", "data"])

    coded = map_texts(encoded, ["doc_id", "ids"],
                      "shard int, doc_id long, n_tokens long, control binary, data binary", code)
    (coded.repartitionById(len(bounds) + 1, F.col("shard"))
     .sortWithinPartitions("shard", "doc_id", "n_tokens", "data")
     .withColumn("position", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{path}/ids"))
    spark.createDataFrame([(i, int(t), counts[int(t)]) for i, t in enumerate(tokens)],
                          "rank long, token long, n long").coalesce(1).write.parquet(f"{path}/ranks")
    write_table(spark.read.parquet(f"{path}/ids").groupBy("shard").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("n_tokens")), f"{path}/shards")


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``shard, position, doc_id, n_tokens, ids``: the documents' token ids read back.

    ``ids`` holds unsigned little-endian 32-bit integers; ``shard`` and then
    ``position`` give the order in the table.
    """
    # One row per token of the vocabulary.
    ranks = spark.read.parquet(f"{path}/ranks").select("rank", "token").collect()
    tokens = np.zeros(len(ranks), "<u4")
    for r in ranks:
        tokens[r.rank] = r.token

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = (tokens[unpack(c.as_py(), d.as_py(), n.as_py())].tobytes()
               for n, c, d in zip(batch.column(3), batch.column(4), batch.column(5)))
        return pa.record_batch([*batch.columns[:4], pa.array(ids, pa.binary())],
                               ["shard", "position", "doc_id", "n_tokens", "ids"])

    return map_texts(spark.read.parquet(f"{path}/ids"),
                     ["shard", "position", "doc_id", "n_tokens", "control", "data"],
                     "shard int, position long, doc_id long, n_tokens long, ids binary", decode)


def with_starts(documents: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before each document in the whole table.

    ``documents`` has ``shard, position, n_tokens`` and ``shards`` the shards'
    totals; there are at most ``MAX_SHARDS`` of those, so they are broadcast.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy("shard").orderBy("position")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (documents.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(F.broadcast(offsets), "shard")
            .withColumn("start", F.col("start") + F.col("offset")).drop("offset"))
