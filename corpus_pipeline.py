"""From raw documents to packed training sequences.

Toxic documents go, one of every group of near duplicates stays, credentials
are replaced in the texts, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.llm import toxicity
from roadtrace.llm.ngram_join import keep_one, ngram_join
from roadtrace.llm.packing import pack_documents
from roadtrace.llm.queries import held_out
from roadtrace.llm.secret_scan import redact_secrets
from roadtrace.llm.token_counts import token_lengths
from roadtrace.llm.token_encoder import default_tokenizer
from roadtrace.session import run_dir, write_table
from roadtrace.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that a model learned from the labelled ones among them rejects."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = write_table(toxicity.score(docs, toxicity.train(docs, labels)), run_dir(spark, "scores"))
    return toxicity.keep_accepted(docs, scored)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that word 5-grams link at a similarity of 0.8."""
    joined = write_table(ngram_join(docs), run_dir(spark, "classes"))
    return keep_one(docs, joined)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every token of every text in a training sequence."""
    return pack_documents(write_table(token_lengths(docs, default_tokenizer()), run_dir(spark, "lengths")))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_join", drop_near_duplicates),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    path = run_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), f"{path}/{name}")
    return docs
