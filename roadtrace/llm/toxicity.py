"""Scoring texts for toxicity with boosted trees over a few dense features.

The features are how dense a text is in insults and in terms that mark toxic
texts in the labelled rows, how often those stand near a second person, and its
rates of capitals, punctuation and obfuscated words. The trees' output is
calibrated by isotonic regression, so a score reads as a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, run_dir, write_table
from .corpus import map_batches, map_texts, texts

# Labelled rows used for fitting at most, the first by a hash of their id.
FIT_ROWS = 20_000
# Learned terms at most, the most telling first.
MOST_TERMS = 2_000
REJECT = 0.7

# Common insults and words of contempt.
INSULTS = frozenset("""
    arsehole asshole bastard bitch bullshit clown coward creep crap cretin cunt damn degenerate dickhead dimwit
    disgusting dumb dumbass fag filth filthy fool freak fuck fucker fucking garbage gross hate hideous idiot idiotic
    idiots ignorant imbecile jackass jerk kill lame liar loser losers lunatic moron moronic morons nazi nigger parasite
    pathetic pervert pig prick psycho pussy rat retard retarded scum scumbag shit shitty shut sick slut stupid suck
    sucks trash twat ugly useless vermin vile whore wimp worthless
""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine tu te toi ton vous votre usted ustedes vos".split())
FEATURES = ["insults", "learned", "hits", "you_near", "capitals", "marks", "shouts", "obfuscated", "length"]

_WORD = re.compile(r"\w+")
_OBFUSCATED = re.compile(r"\b[^\W\d_]+[0-9@$*!|]+[^\W\d_]+\b")
_PLAIN = str.maketrans("013457@$!|", "oieastasil")
_PREFIXES = (3, 4, 5, 6, 7)
_NEAR = 5
# Terms that a task counts before it hands the counts on.
_MOST_COUNTED = 200_000


def _terms(word: str) -> Iterator[str]:
    """A word and, marked by a star, its beginnings."""
    yield word
    for n in _PREFIXES:
        if len(word) > n:
            yield word[:n] + "*"


class Lexicon:
    """Insults and learned terms, looked up once per distinct word."""

    def __init__(self, learned: Mapping[str, float], kept_words: int = 150_000):
        self.learned = learned
        self._kept_words = kept_words
        self._kept: dict[str, int] = {}

    def kind(self, word: str) -> int:
        """1 for an insult, 2 for a learned term, 3 for a second person, 0 for others."""
        found = self._kept.get(word)
        if found is None:
            found = (1 if word in INSULTS else 3 if word in SECOND_PERSON
                     else 2 if any(t in self.learned for t in _terms(word)) else 0)
            if len(self._kept) >= self._kept_words:
                self._kept.clear()
            self._kept[word] = found
        return found

    def features(self, text: str) -> tuple[float, ...]:
        """The values of ``FEATURES`` for a whole text; an empty one has zeros."""
        words = _WORD.findall(text.lower())
        if not words:
            return (0.0,) * len(FEATURES)
        kinds = bytes(map(self.kind, words))
        odd = [m.translate(_PLAIN).lower() for m in _OBFUSCATED.findall(text)]
        hidden = sum(w in INSULTS for w in odd)
        insults, learned = kinds.count(1) + hidden, kinds.count(2)
        near = 0
        if kinds.count(3) and (insults or learned):
            near = sum(1 in (part := kinds[max(0, i - _NEAR):i + _NEAR + 1]) or 2 in part
                       for i, kind in enumerate(kinds) if kind == 3)
        size, count = len(text), len(words)
        letters = sum(map(str.isupper, text)) if not text.islower() else 0
        return (insults / count, learned / count, float(min(insults + learned, 50)), near / count, letters / size,
                (size - sum(map(len, words)) - text.count(" ")) / size, (text.count("!") + text.count("?")) / count,
                len(odd) / count, math.log1p(count))


class Model(NamedTuple):
    """All that scoring needs; without trees, every text has the score ``share``."""

    learned: dict[str, float]
    share: float
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _learned_terms(rows: DataFrame) -> dict[str, float]:
    """Words and beginnings that stand in toxic rows far more often than in others, with log odds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(toxic: int, terms: Counter[str]) -> pa.RecordBatch:
            n = pa.array(list(terms.values()), pa.int64())
            none = pa.array([0] * len(terms), pa.int64())
            return pa.record_batch([pa.array(list(terms), pa.string()), *((n, none) if toxic else (none, n))],
                                   ["term", "toxic", "clean"])

        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
                seen[toxic].update({t for w in set(_WORD.findall(text.lower())) for t in _terms(w)})
                if len(seen[toxic]) > _MOST_COUNTED:
                    yield rows(toxic, seen[toxic])
                    seen[toxic].clear()
        yield from (rows(toxic, seen[toxic]) for toxic in (0, 1))

    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1))
    found = (rows.select("text", "toxic").transform(map_batches, count, "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where("toxic >= 4").withColumn("odds", odds).where("odds >= 3")
             .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(MOST_TERMS))
    return {r.term: r.odds for r in found.collect()}


def text_features(docs: DataFrame, learned: Mapping[str, float], *keep: str) -> DataFrame:
    """``keep`` columns and ``FEATURES`` of every whole text."""
    held = {}

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        lexicon = held.setdefault("lexicon", Lexicon(learned))
        values = zip(*map(lexicon.features, texts(batch.column(0))))
        return pa.record_batch([*batch.columns[1:], *(pa.array(v, pa.float64()) for v in values)], [*keep, *FEATURES])

    schema = ", ".join([*(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keep),
                        *(f"{f} double" for f in FEATURES)])
    return map_texts(docs, ["text", *keep], schema, convert)


def _raw(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    """Add ``_margin``, the trees' raw output."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(features)
    return trees.transform(rows).withColumn("_margin", vector_to_array("_raw")[1])


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Fit on the rows of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    At most ``fit_rows`` rows are used. Terms are learned from one half of them
    and the trees from the other, in which those terms are no foregone
    conclusion; a part of that half is kept for the calibration. If there are
    rows of one class only, the model gives every text that class's share.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = write_table(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                       .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(8))),
                       f"{run_dir(docs.sparkSession, 'toxicity')}/rows")
    learned = _learned_terms(rows.where("part < 4"))
    fit = write_table(text_features(rows.where("part >= 4"), learned, "toxic", "part").coalesce(2),
                      f"{run_dir(docs.sparkSession, 'toxicity')}/features")
    counts = {(r.toxic, r.last): r["count"] for r in fit.groupBy("toxic", (F.col("part") == 7).alias("last")).count().collect()}
    total = sum(counts.values())
    share = sum(n for (toxic, _), n in counts.items() if toxic) / total if total else 0.0
    if any((toxic, last) not in counts for toxic in (0, 1) for last in (True, False)):
        return Model(learned, share, None, None)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(fit.where("part < 7"))
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3,
                          seed=1).setRawPredictionCol("_raw").fit(assembled)
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="toxic", predictionCol="score").fit(
        _raw(trees, fit.where("part = 7")).select("_margin", F.col("toxic").cast("double").alias("toxic")))
    return Model(learned, share, trees, calibration)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability of label 1, ``predicted`` 1 from ``REJECT``
    on. Null texts count as empty, and empty ones are scored like any other.
    Repeated rows are scored each; other columns are ignored.
    """
    if model.trees is None:
        scored = docs.select("doc_id", F.lit(model.share).alias("score"))
    else:
        scored = model.calibration.transform(_raw(model.trees, text_features(docs, model.learned, "doc_id")))
    return scored.select("doc_id", "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))


def keep_accepted(docs: DataFrame, scored: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for the documents that :func:`score` predicts to be toxic."""
    rejected = scored.where("predicted = 1").select("doc_id").distinct()
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti")
