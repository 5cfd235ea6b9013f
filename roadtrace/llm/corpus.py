"""Shared pieces of the corpus operators: text columns in Arrow batches, ordered shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Shards of an ordered table: their first ids are held by every task, so their number is bounded.
MAX_SHARDS = 10_000
# Texts that a worker converts at a time.
BATCH_ROWS = 1000
# Bytes that Spark hands to a worker at a time, unless the session sets another limit.
BATCH_BYTES = 8 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def texts(column: pa.ChunkedArray | pa.Array) -> Iterator[str]:
    """The strings of an Arrow column one at a time, nulls as the empty text."""
    for value in column:
        yield value.as_py() or ""


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` in batches of at most ``BATCH_BYTES`` or one row, however long the rows are."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def map_texts(docs: DataFrame, columns: Sequence[str], schema: str,
              convert: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply ``convert`` to Arrow batches of the chosen columns; only these are read.

    Batches are cut small, and memory that Arrow keeps for later is given back,
    since workers live on and share their machine with others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                yield convert(batch.slice(at, BATCH_ROWS))
        pa.default_memory_pool().release_unused()
    return map_batches(docs.select(*columns), run, schema)


def shard_bounds(df: DataFrame, column: str, shards: int) -> list[int]:
    """Smallest ids of shards 1, 2, ... so that ``shards`` ranges of ``column`` hold similar counts."""
    shards = min(max(shards, 1), MAX_SHARDS)
    if shards == 1:
        return []
    at = [i / shards for i in range(1, shards)]
    found = df.select(F.percentile_approx(column, at, 100 * shards)).head()[0] or []
    return sorted(set(found))
