"""Skew-safe ordered neighbours and running sums within a key.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
single hot key (a placeholder trip id shared by many devices, one parking
edge) can hold a large share of all rows. These helpers split each key into
time buckets: the window runs per ``(key, bucket)``, and a small per-bucket
summary (one row per key and bucket) carries values across bucket borders.
The result is identical to the unbucketed window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    carry: Sequence[str], prev: bool = True, next: bool = True,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``_prev`` and ``_next`` structs of the ``carry`` columns of the
    neighbouring rows in ``order`` within ``keys``.

    ``order[0]`` must be the timestamp column; the rows are ordered by all of
    ``order`` and ``carry`` must include ``order`` so that rows that tie on the
    whole order are interchangeable.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    ts = order[0]
    sorted_carry = order + [c for c in carry if c not in order]
    s = F.struct(*[F.col(c) for c in sorted_carry])
    df = df.withColumn("_bk", _bucket(ts, bucket_seconds))
    w = Window.partitionBy(*keys, "_bk").orderBy(*order)
    if prev:
        df = df.withColumn("_prev", F.lag(s).over(w))
    if next:
        df = df.withColumn("_next", F.lead(s).over(w))
    summary = df.groupBy(*keys, "_bk").agg(F.min(s).alias("_bfirst"), F.max(s).alias("_blast"))
    wb = Window.partitionBy(*keys).orderBy("_bk")
    cols = [*keys, "_bk"]
    if prev:
        cols.append(F.lag("_blast").over(wb).alias("_plast"))
    if next:
        cols.append(F.lead("_bfirst").over(wb).alias("_nfirst"))
    summary = summary.select(*cols)
    out = df.join(summary, [*keys, "_bk"], "inner")
    if prev:
        out = out.withColumn("_prev", F.coalesce("_prev", "_plast")).drop("_plast")
    if next:
        out = out.withColumn("_next", F.coalesce("_next", "_nfirst")).drop("_nfirst")
    return out.drop("_bk")


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     value: Column, out: str,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` in ``order`` within ``keys``.

    Rows that tie on the whole order get the sum through the tie as a plain
    ``rowsBetween`` window would, in some order among themselves; callers use
    values that are equal on such rows.
    """
    keys, order = list(keys), list(order)
    df = df.withColumn("_bk", _bucket(order[0], bucket_seconds)).withColumn("_val", value)
    w = (Window.partitionBy(*keys, "_bk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_inb", F.sum("_val").over(w))
    totals = df.groupBy(*keys, "_bk").agg(F.sum("_val").alias("_tot"))
    wb = (Window.partitionBy(*keys).orderBy("_bk")
          .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*keys, "_bk", F.coalesce(F.sum("_tot").over(wb), F.lit(0)).alias("_before"))
    return (df.join(totals, [*keys, "_bk"], "inner")
            .withColumn(out, F.col("_before") + F.col("_inb"))
            .drop("_bk", "_val", "_inb", "_before"))


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> tuple[DataFrame, int]:
    """The first ``n`` rows of a result in ``order`` (a top-k, not a full sort) and its row count."""
    return df.orderBy(*order).limit(n), df.count()
