"""Small invented texts with the oddities that every operator must bear."""

import random

WORDS = "river stone cloud amber field window paper green seven quiet market bridge candle forest winter".split()


def running_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", f"{rng.randrange(99)}"]) for _ in range(words))


# Null, empty and blank texts, repeats, uneven white space, several scripts, and a long one without spaces.
ODD = [(0, None), (1, ""), (2, " "), (3, "a  b\n\n c\t"), (4, "naïve café 東京。 привет 😀 ok"), (5, "x" * 5000),
       (6, running_text(6, 400)), (7, running_text(6, 400)), (8, "don't we'll <|endoftext|> stop.\nGo on!!"),
       (9, running_text(9, 3)), (9, running_text(9, 3)), (12, running_text(12, 3000))]


def odd_docs(spark, rows=ODD):
    """``rows`` as documents, with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "other", 7, -1) for i, t in rows],
                                 "doc_id long, text string, ids string, shard int, n_tokens int")
