"""Exact token totals for every context limit, from a histogram of encoded lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .corpus import map_texts, texts
from .token_encoder import encoder

# Lengths are summed within stretches of so many and then over these, so no task reads them all.
STRETCH = 4096


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text; null and empty texts have none."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = encoder(tokenizer)
        size = coder.dtype.itemsize
        return pa.record_batch([batch.column(0), pa.array(
            [len(coder.encode(t)) // size for t in texts(batch.column(1))], pa.int64())], ["doc_id", "n_tokens"])
    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_tokens long", convert)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals at every length that occurs in ``lengths`` (``n_tokens``).

    Per length, taken as a context limit: ``documents`` of just that length;
    ``longer_or_equal`` documents and their ``tokens_from``; ``share_below``,
    the part of all documents that is shorter, so the quantile q is the largest
    length whose share is q or less; ``kept_tokens`` if every document is cut
    at the limit and ``lost_tokens`` then. Between two lengths the totals follow
    from the next longer one (:func:`totals_at`). An empty table gives no rows.
    """
    counts = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents"))
    # Read twice below: written first, so that every text is encoded once.
    counts = write_table(counts, run_dir(lengths.sparkSession, "length-counts")).withColumn(
        "stretch", F.expr(f"n_tokens div {STRETCH}"))
    per_stretch = counts.groupBy("stretch").agg(
        F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t"))
    later = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = per_stretch.select(
        "stretch", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_after"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_after"),
        F.sum("d").over(everything).alias("d_all"), F.sum("t").over(everything).alias("t_all"))
    within = Window.partitionBy("stretch").orderBy(F.desc("n_tokens"))
    suffix = counts.join(after, "stretch").select(
        "n_tokens", "documents", "d_all", "t_all",
        (F.sum("documents").over(within) + F.col("d_after")).alias("longer_or_equal"),
        (F.sum(F.col("documents") * F.col("n_tokens")).over(within) + F.col("t_after")).alias("tokens_from"))
    kept = F.col("t_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("longer_or_equal")
    return suffix.select("n_tokens", "documents", "longer_or_equal", "tokens_from",
                         (1 - F.col("longer_or_equal") / F.col("d_all")).alias("share_below"),
                         kept.alias("kept_tokens"), (F.col("t_all") - kept).alias("lost_tokens"))


def totals_at(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: tokens kept and lost when every document is cut at ``limit``, and documents cut."""
    cut = F.when(F.col("n_tokens") > limit, F.col("documents")).otherwise(0)
    return histogram.agg(
        F.coalesce(F.sum(F.col("documents") * F.least("n_tokens", F.lit(limit))), F.lit(0)).alias("kept_tokens"),
        F.coalesce(F.sum(cut * (F.col("n_tokens") - limit)), F.lit(0)).alias("lost_tokens"),
        F.coalesce(F.sum(cut), F.lit(0)).alias("cut_documents"))
