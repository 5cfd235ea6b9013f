"""Vector codes and hard negatives against plain loops over all pairs."""

import math

import numpy as np
import pytest

from roadtrace.llm import hard_negatives as negatives
from roadtrace.llm.vector_codes import compress_vectors, measure_all, measure_doubtful

SCHEMA = "vec_id long, embedding array<float>, label int, code string, whole int, kept string"
ODD = [(7000, None, 1), (7100, [math.nan] * 10, 1), (7200, [math.inf] * 10, 1), (7300, [0.5] * 9 + [None], 1),
       (7400, [1.0, 2.0], 1), (7500, [], 2)]


def table(spark, points, labels, ids=None):
    ids = range(len(points)) if ids is None else ids
    rows = [(int(i), p.tolist(), label) for i, p, label in zip(ids, points, labels)]
    return spark.createDataFrame([(*r, "", 0, "") for r in rows + ODD], SCHEMA)


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    found = (rng.normal(size=(9, 10))[rng.integers(9, size=900)] + rng.normal(size=(900, 10)) / 2).astype(np.float32)
    found[200:500] = found[7]  # many copies of one vector
    found[500:520] = 0
    return found


def plain_codes(points, parts, entries, rounds):
    whole = np.floor(points.astype(float) * 1024).astype(int)
    cut = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(whole), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def assign():
        squares = np.stack([((cut[:, p][:, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        return squares.argmin(2), squares.min(2).sum(1)

    for _ in range(rounds):
        code, _ = assign()
        for p in range(parts):
            for entry in set(code[:, p]):
                own = cut[code[:, p] == entry, p]
                books[p, entry] = own.sum(0) // len(own)
    return *assign(), books


@pytest.mark.parametrize("rounds", [0, 1, 5])
def test_codes_equal_plain_k_means(spark, points, rounds):
    labels = [None if i % 5 == 0 else i % 3 for i in range(len(points))]
    coded, books = compress_vectors(table(spark, points, labels), ("vec_id", "label"), entries=60, rounds=rounds)
    code, error, plain = plain_codes(points, 4, 60, rounds)
    assert np.array_equal(books, plain)
    assert {(r.vec_id, r.label, tuple(r.code), r.error) for r in coded.collect()} == {
        (i, labels[i], tuple(code[i]), error[i]) for i in range(len(points))}


def test_bounds_survive_large_and_small_moves():
    rng = np.random.default_rng(5)
    points = rng.integers(-40, 40, (500, 3)).astype(float)
    book = rng.integers(-40, 40, (30, 3)).astype(float)
    state, _ = measure_all(points, book, 8)
    measured = []
    for size in (30, 3, 1, 0, 2):
        after = book + rng.integers(-size, size + 1, book.shape)
        moved = np.ceil(np.sqrt(((after - book) ** 2).sum(1))).astype(int)
        book = after
        state, error, needed = measure_doubtful(points, book, moved, state, state.near.shape[1])
        squares = ((points[:, None] - book) ** 2).sum(2)
        assert np.array_equal(state.near[:, 0], squares.argmin(1)) and np.array_equal(error, squares.min(1))
        measured.append(needed.mean())
    assert measured[3] < 2 < measured[0]  # entries that stay need no measuring, ties apart


def test_codes_of_few_or_no_vectors(spark):
    few = table(spark, np.array([[1, 2], [1, 2], [3, 4]]) / 4, [0, 0, 0])
    coded, books = compress_vectors(few.where("vec_id < 7000"), parts=4)
    assert sorted((r.vec_id, r.code[:2], r.error) for r in coded.collect()) == [
        (0, b"\0\0", 0), (1, b"\0\0", 0), (2, b"\2\2", 0)]
    assert books.shape == (4, 3, 1)
    assert compress_vectors(few.limit(0))[0].count() == 0


def plain_negatives(ids, points, labels):
    whole = np.floor(points.astype(float) * 256).astype(int)
    found = set()
    for a in np.flatnonzero(ids % 50 == 0):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a and labels[i] is not None]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(fits[:10], 1)}
    return found


@pytest.mark.parametrize("block_rows", [1 << 17, 100])
def test_negatives_equal_plain_loops(spark, points, monkeypatch, block_rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    labels = [None if i % 11 == 10 else i // 3 % 4 for i in range(len(points))]
    vectors = table(spark, points, labels)
    asked = vectors.where("vec_id % 50 = 0")
    found = negatives.hard_negatives(vectors, asked.union(asked)).collect()
    expected = plain_negatives(np.arange(len(points)), points, labels)
    assert len(found) == len(expected) > 300 and {tuple(r) for r in found} == expected
    assert negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0
    assert negatives.hard_negatives(vectors, asked.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [1, 150, 60_000, 30_000_000])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(1)
    points = rng.integers(-largest, largest + 1, (41, 24))
    points[0], points[1] = largest, -largest
    how = negatives.packing(24, largest)
    assert how.fields > 1 or largest > 1000
    scores = negatives.exact_scores(points[:5], negatives.pack_candidates(points, how), len(points), how)
    assert np.array_equal(scores, points[:5] @ points.T)
