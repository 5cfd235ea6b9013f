"""Quality rules: counts against plain loops, and verdicts on invented texts of known kinds."""

import os
import random
import re

from roadtrace.llm.piece_encoder import default_model
from roadtrace.llm.quality_rules import judge_texts, repeated_words, script, vocabulary
from roadtrace.llm.token_encoder import default_tokenizer

from .odd_texts import ODD, odd_docs, running_text

BOTH = [default_model(), default_tokenizer()]


def plain_repeats(words):
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    return len({i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)})


def test_repeated_words_equal_a_plain_loop():
    rng = random.Random(2)
    for length in [0, 1, 4, 5, 6, 7, 30, 200]:
        for kinds in (1, 2, 3, 8):
            words = [str(rng.randrange(kinds)) for _ in range(length)]
            assert repeated_words(words) == plain_repeats(words)


def test_counts_of_odd_texts(spark):
    repeated = "one two three four five six\n\none two three four five six\nend | of * it"
    rows = [*ODD, (None, repeated)]
    found = judge_texts(odd_docs(spark, rows), BOTH).collect()
    assert len(found) == len(rows)
    for r in found:
        text = next(t for i, t in rows if i == r.doc_id) or ""
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == plain_repeats(words)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))
        assert r.kept == (not r.base_failed)  # too few texts to say what is usual
    assert judge_texts(odd_docs(spark).limit(0), BOTH).count() == 0


def test_unusual_texts_are_rejected_by_language(spark):
    usual = [(i, running_text(i, 150), "en") for i in range(300)]
    # Made up for the test: capitals, marks after every word, and a script that the vocabulary spells in bytes.
    odd = [(1000, running_text(1, 150).upper(), "en"), (1001, running_text(2, 150).replace(" ", "$$$ &&& "), "en"),
           (1002, " ".join(chr(0x1200 + i) * 3 for i in range(150)), "en")]
    other = [(2000 + i, running_text(i, 150).upper(), None) for i in range(60)]
    docs = spark.createDataFrame(usual + odd + other, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in judge_texts(docs, [default_model()]).collect()}
    assert not any(kept[i] for i, *_ in odd)
    assert sum(kept[i] for i, *_ in usual) >= 295
    assert sum(kept[i] for i, *_ in other) >= 57  # capitals are usual among texts of their own group


def test_measures_of_single_texts():
    assert [script(t) for t in ("", "1 2", "abcd где", "где ab")] == ["", "", "LATIN", "CYRILLIC"]
    for path in BOTH:
        words = vocabulary(path)
        assert words.measure("") is None
        assert words.measure("ሀ" * 8)["fallback"] > 0.8 > 0.1 > words.measure("river stone")["fallback"]
        assert words.measure("river " * 50)["entropy"] < 1 < words.measure(running_text(1, 50))["entropy"]
    assert os.path.basename(BOTH[0]).endswith(".model")
