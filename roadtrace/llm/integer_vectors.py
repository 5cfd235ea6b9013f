"""Vectors scaled to whole numbers, so that distances and products are exact and ties are real."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class WholeVectors(NamedTuple):
    """``rows`` holds ``whole`` (array of long) and the kept columns in the struct ``kept``."""

    rows: DataFrame
    width: int
    largest: int
    count: int


def whole_vectors(vectors: DataFrame, scale: int, columns: tuple[str, ...]) -> WholeVectors:
    """Components ``x`` as ``floor(scale * x)``, with the width, the largest magnitude and the number of rows.

    Left out are null vectors, those with null or non-finite components, and
    those whose length isn't the most frequent one. Only ``columns`` and
    ``embedding`` are read.
    """
    x = F.col("embedding").cast("array<double>")
    good = vectors.where(F.col("embedding").isNotNull() & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))
    rows = good.select(F.struct(*columns).alias("kept"),
                       F.transform(x, lambda c: F.floor(c * float(scale))).alias("whole"))
    largest = F.array_max(F.transform("whole", F.abs))
    usual = (rows.where(F.size("whole") > 0).groupBy(F.size("whole").alias("width"))
             .agg(F.count("*").alias("n"), F.max(largest).alias("largest")).orderBy(F.desc("n"), "width").head())
    if usual is None:
        return WholeVectors(rows.limit(0), 0, 0, 0)
    return WholeVectors(rows.where(F.size("whole") == usual.width), usual.width, usual.largest, usual.n)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists of whole numbers as one array."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy().reshape(len(column), -1)


def exact_type(largest_result: int) -> type:
    """The fastest number type in which sums up to ``largest_result`` are exact."""
    if largest_result < 1 << 53:
        return np.float64
    if largest_result < 1 << 62:
        return np.int64
    raise ValueError("vector components are too large for exact 64-bit results; choose a smaller scale")
