"""Quality rules for texts: repetition limits, and how well public vocabularies fit the text.

Running text of one language takes a steady number of characters per token,
rarely falls back to single bytes and spreads its tokens evenly. Markup, shouting,
lists and text in another language than stated do not. Each measure's usual
range is taken from all texts of the same language and the nearest length, and
a text outside it is rejected.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, run_dir, write_table
from .corpus import map_texts, texts
from .token_encoder import encoder

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BLANKS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
WINDOW = 5
# A range is taken from this many texts or more; fewer are no evidence against a text.
LEAST_TEXTS = 50
# How far beyond the quartiles a measure may lie, in quartile distances, and the least such distance.
REACH = 2.0
LEAST_SPREAD = {"chars_per_token": 0.025, "fallback": 0.01, "entropy": 0.075}


def repeated_words(words: Sequence[str]) -> int:
    """How many words lie in a run of ``WINDOW`` words that occurs more than once."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    runs = ids
    for length in range(1, WINDOW):  # equal runs get equal numbers, which stay below the number of words
        runs = np.unique(runs[:-1] * len(numbers) + ids[length:], return_inverse=True)[1]
    start = (np.bincount(runs)[runs] > 1).astype(np.int64)
    covering = np.cumsum(np.pad(start, (0, WINDOW - 1))) - np.cumsum(np.pad(start, (WINDOW, 0)))[:len(words)]
    return int(np.count_nonzero(covering))


def script(text: str) -> str:
    """The script that most letters of the text belong to, such as LATIN; empty without letters."""
    found: Counter[str] = Counter()
    for char, n in Counter(text).items():
        if char.isalpha():
            found[unicodedata.name(char, "OTHER").split()[0]] += n
    return min(found, key=lambda s: (-found[s], s), default="")


class Vocabulary:
    """Token ids of texts, and which ids stand for bytes rather than characters.

    ``path`` is a SentencePiece model (``.model``) or a byte-level tokenizer (``.json``).
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_file=path)
            self._encode, self._dtype = pieces.encode, None
            self.fallback = np.array([pieces.is_byte(i) or pieces.is_unknown(i) for i in range(len(pieces))])
        else:
            tokens = encoder(path)
            self._encode, self._dtype = tokens.encode, tokens.dtype
            self.fallback = tokens.incomplete_tokens()

    def measure(self, text: str) -> dict | None:
        """Tokens, characters per token, share of byte tokens, and entropy in bits; None without tokens."""
        ids = self._encode(text)
        ids = np.array(ids, np.int64) if self._dtype is None else np.frombuffer(ids, self._dtype)
        if not len(ids):
            return None
        counts = np.bincount(ids)
        share = counts[counts > 0] / len(ids)
        return {"n_tokens": len(ids), "chars_per_token": len(text) / len(ids),
                "fallback": float(self.fallback[ids].mean()), "entropy": float(-(share * np.log2(share)).sum())}


@functools.lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The worker's copy of the vocabulary in ``path``."""
    return Vocabulary(path)


_FIT = "struct<n_tokens:long,chars_per_token:double,fallback:double,entropy:double>"
_MEASURES = (f"doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             f"n_repeat_words long, fits array<{_FIT}>")


def measure_texts(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """Word and repetition counts of every whole text, and its measures by each vocabulary."""
    def measures(doc_id: int | None, text: str, language: str | None) -> dict:
        words = _WORD.findall(text)
        lines = Counter(line for line in text.split("\n") if line.strip(_BLANKS))
        return {"doc_id": doc_id, "language": language or script(text), "n_words": len(words),
                "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, _SYMBOLS)),
                "n_dup_lines": lines.total() - len(lines), "n_repeat_words": repeated_words(words),
                "fits": [vocabulary(path).measure(text) for path in vocabularies]}

    fit = pa.struct([("n_tokens", pa.int64()), *((m, pa.float64()) for m in LEAST_SPREAD)])
    schema = pa.schema([("doc_id", pa.int64()), ("language", pa.string()),
                        *((n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                        ("fits", pa.list_(fit))])

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [measures(i.as_py(), text, lang.as_py())
             for i, text, lang in zip(batch.column(0), texts(batch.column(1)), batch.column(2))], schema)

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return map_texts(docs.select("doc_id", "text", lang.alias("lang")), ["doc_id", "text", "lang"], _MEASURES, convert)


def _length_class(fit: Column) -> Column:
    """Texts of similar length share a class: each spans a doubling of tokens."""
    return F.floor(F.log2(fit["n_tokens"])).cast("int")


def usual_quartiles(measured: DataFrame, number: int) -> DataFrame:
    """Per ``language`` the quartiles of each measure by vocabulary ``number``, for every length with enough texts."""
    fit = F.col("fits")[number]
    quartiles = [F.percentile_approx(fit[m], [0.25, 0.75], 1000).alias(m) for m in LEAST_SPREAD]
    return (measured.where(fit.isNotNull()).groupBy("language", _length_class(fit).alias("length_class"))
            .agg(F.count("*").alias("n"), *quartiles).where(F.col("n") >= LEAST_TEXTS)
            .groupBy("language").agg(F.collect_list(F.struct("length_class", *LEAST_SPREAD)).alias("usual")))


def _is_usual(fit: Column, usual: Column) -> Column:
    """Whether all measures lie in the range of the nearest length, which widens with the distance to it."""
    nearest = F.array_min(F.transform(usual, lambda u: F.struct(
        F.abs(u["length_class"] - _length_class(fit)).alias("distance"), u.alias("quartiles"))))
    inside = F.lit(True)
    for m, least in LEAST_SPREAD.items():
        low, high = nearest["quartiles"][m][0], nearest["quartiles"][m][1]
        reach = REACH * (1 + nearest["distance"]) * F.greatest(high - low, F.lit(least))
        inside &= fit[m].between(low - reach, high + reach)
    return F.coalesce(inside, F.lit(True))


def judge_texts(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """One row per row of ``docs`` with its measures, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and, if known, ``lang``; other columns are
    ignored. ``base_failed`` marks texts of fewer than 10 words or with over 20
    percent of them in repeated runs. The others are kept if every measure of
    every vocabulary lies in the usual range of their language (their script,
    where no language is given) and length. A null text counts as empty and
    fails; repeated rows are judged alike; an empty table gives no rows.

    Texts are read once; the ranges come from the written measures of all.
    """
    measured = write_table(measure_texts(docs, vocabularies), run_dir(docs.sparkSession, "text-measures"))
    judged = measured.withColumn("base_failed", (F.col("n_words") < 10)
                                 | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    fits = F.lit(True)
    for number in range(len(vocabularies)):
        usual = usual_quartiles(measured, number).select(
            F.col("language").alias(f"language_{number}"), F.col("usual").alias(f"usual_{number}"))
        judged = judged.join(broadcast_if_small(usual), F.col("language") == F.col(f"language_{number}"), "left")
        fits &= _is_usual(F.col("fits")[number], F.col(f"usual_{number}"))
    return judged.withColumn("kept", ~F.col("base_failed") & fits).select(*measured.columns, "base_failed", "kept")
