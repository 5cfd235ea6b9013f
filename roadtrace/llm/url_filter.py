"""Judging web addresses by rules and, where none fits, by a small learned model.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled_urls import ALLOWED, BLOCKED

FEATURES = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _grams(text: Column, mark: str) -> Column:
    """Character 3- to 5-grams of a text between boundary marks; digits count as alike."""
    text = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]", "0"), F.lit("$"))
    return F.flatten(F.transform(F.array(*map(F.lit, (3, 4, 5))), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
        lambda i: F.concat(F.lit(mark), F.substring(text, i, n)))))


def url_grams(host: Column, path: Column) -> Column:
    """The distinct n-grams of both parts, told apart by a mark."""
    return F.array_distinct(F.concat(_grams(host, "h"), _grams(path, "p")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url``, ``label`` (1: block)."""
    def rows(urls: str, label: int) -> DataFrame:
        return spark.range(1).select(F.explode(F.split(F.lit(urls.strip()), r"\s+")).alias("url"),
                                     F.lit(float(label)).alias("label"))
    return rows(BLOCKED, 1).union(rows(ALLOWED, 0))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model on a small table of ``url`` and ``label`` (1: block, 0: allow)."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("url is not null and label is not null").select(
        url_grams(host, path).alias("_grams"), F.col("label").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50,
                           probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted"),
    ]).fit(rows)


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, null if none fits.

    A rule is a verdict and ``host/path``: it fits the host and its subdomains
    where the address's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel,
          threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id``, ``url``).

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else
    block if the model's ``score`` reaches ``threshold``. A null address, or
    one without ``://``, has an empty host and path and is judged by the model
    on those. Repeated rows are judged each; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(parts.withColumn("_grams", url_grams(F.col("host"), F.col("path"))))
    score = vector_to_array("_probability")[1]
    rule = best_rule(F.col("host"), F.col("path"), rules)
    return scored.withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(score >= threshold, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"))
