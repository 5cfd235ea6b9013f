"""Jobs over the corpus tables; each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small, run_dir, write_table
from ..sources.tables import read_table
from . import secret_scan, token_table, toxicity, url_filter, winnowing
from .ngram_join import ngram_join as join_ngrams
from .packing import pack_documents
from .piece_encoder import default_model, encode_pieces
from .quality_rules import judge_texts
from .token_counts import length_histogram, token_lengths
from .token_encoder import default_tokenizer
from .vector_codes import books_digest, compress_vectors
from .vector_search import nearest_neighbours


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token ids and read them back.

    Per document ``doc_id``, ``start`` (ids before it), ``n_tokens`` with the
    end id, and ``ids_crc32`` over its ids as 32-bit integers.
    """
    path = run_dir(spark, "token-table")
    token_table.write_token_table(read_table(spark, tables_dir, "documents"), path,
                                  default_tokenizer())
    read = token_table.read_token_table(spark, path).select(
        "shard", "position", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    placed = token_table.with_starts(read, spark.read.parquet(f"{path}/shards"))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def ngram_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates: per document its class and how many others are 0.8 similar in word 5-grams."""
    return join_ngrams(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprints of every text, and how alike its edited form's and the next text's are."""
    return winnowing.compare_with_next(read_table(spark, tables_dir, "documents"))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every text, and whether they decode to it."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), default_model())


def secret_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per text: counts of the strong kinds, a checksum of their spans, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    counts = [secret_scan.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in secret_scan.STRONG]
    return found.select(
        "doc_id", *counts,
        F.sha2(secret_scan.span_text(F.col("spans"), secret_scan.STRONG), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals, quantiles and losses for every context limit."""
    return length_histogram(token_lengths(read_table(spark, tables_dir, "documents"), default_tokenizer()))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8192 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    lengths = write_table(token_lengths(docs, default_tokenizer()), run_dir(spark, "lengths"))
    return pack_documents(lengths)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts of every text, and whether it passes the quality rules."""
    return judge_texts(read_table(spark, tables_dir, "documents"), [default_model()]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "language", F.col("fits")[0].alias("fit"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four bytes, with its squared error, its label's total, and a checksum of the codebooks."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings"), ("vec_id", "label"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books_digest(books)).alias("codebooks_sha256"))


# Verdicts that go before the model's: whole domains, and parts of single sites.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's address, by rule or else by the model."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge(read_table(spark, tables_dir, "pages"), URL_RULES, model)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of them, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text, learned from the labels that aren't held out."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
