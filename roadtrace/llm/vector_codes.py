"""Vectors compressed to one byte per part, with codebooks found by exact integer k-means.

Every vector is cut into equal parts, and every part position has its own
codebook. The rounds avoid most distances with adaptive bounds (Drake and
Hamerly): for every part its closest entries are stored in order, each with a
lower bound of its distance, and one outer bound for all other entries. When
the entries move, the bounds shrink by the movement. Only entries whose bound no
longer proves them farther away than the assigned one are measured, in whole
numbers, so results equal those of plain k-means to the last digit. How many
entries are stored follows how many the last round had to look at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .corpus import map_batches
from .integer_vectors import exact_type, matrix, whole_vectors

# Closest entries stored per part at first.
FIRST_KEPT = 24
CHUNK_ROWS = 4096


class Closest(NamedTuple):
    """Per row the closest entries (the assigned one first), their lower bounds, and the bound of all others."""

    near: np.ndarray
    low: np.ndarray
    outer: np.ndarray


def _root(squares: np.ndarray) -> np.ndarray:
    """Whole square roots, rounded down."""
    root = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return root - (root * root > squares)


def measure_all(points: np.ndarray, book: np.ndarray, kept: int) -> tuple[Closest, np.ndarray]:
    """The ``kept`` closest entries by measuring all, and the squared distance to the first; ties to lower entries."""
    squares = ((points * points).sum(1)[:, None] - 2 * points @ book.T + (book * book).sum(1)).astype(np.int64)
    rows, kept = np.arange(len(points)), min(kept, len(book))
    best = squares.argmin(1)
    error = squares[rows, best]
    squares[rows, best] = -1
    near = np.argpartition(squares, min(kept, len(book) - 1), axis=1)[:, :kept + 1]
    near = np.take_along_axis(near, np.take_along_axis(squares, near, 1).argsort(1), 1)
    low = _root(np.maximum(np.take_along_axis(squares, near, 1), 0))
    low[:, 0] = _root(error)
    outer = low[:, kept] if kept < len(book) else np.zeros(len(points), np.int64)
    return Closest(near[:, :kept], low[:, :kept], outer), error


def measure_doubtful(points: np.ndarray, book: np.ndarray, moved: np.ndarray, before: Closest, kept: int
                     ) -> tuple[Closest, np.ndarray, np.ndarray]:
    """:func:`measure_all` after the entries moved by at most ``moved``, measuring only what the bounds leave open.

    Also returns how many stored entries each row had to look at; all of them
    and one more where the outer bound failed.
    """
    near, low = before.near[:, :kept], before.low - moved[before.near]
    outer = before.outer - moved.max()
    if before.near.shape[1] == len(book):
        outer = np.full(len(points), np.iinfo(np.int32).max)
    if kept < low.shape[1]:
        outer = np.minimum(outer, low[:, kept:].min(1))
        low = low[:, :kept]
    error = ((points - book[near[:, 0]]) ** 2).sum(1).astype(np.int64)
    doubtful = (low <= 0) | (low * low <= error[:, None])
    doubtful[:, 0] = False
    lost = (outer <= 0) | (outer * outer <= error)
    needed = np.where(lost, near.shape[1] + 1, doubtful.sum(1) + 1)

    squares = np.full(near.shape, np.iinfo(np.int64).max)
    squares[:, 0] = error
    row, column = np.nonzero(doubtful & ~lost[:, None])
    squares[row, column] = ((points[row] - book[near[row, column]]) ** 2).sum(1)
    low[:, 0] = _root(error)
    low[row, column] = _root(squares[row, column])
    error = squares.min(1)
    best = np.where(squares == error[:, None], near, len(book)).argmin(1)
    rank = low.copy()
    rank[np.arange(len(points)), best] = -1
    order = rank.argsort(1, kind="stable")
    near, low = np.take_along_axis(near, order, 1), np.take_along_axis(low, order, 1)
    if lost.any():
        again, error[lost] = measure_all(points[lost], book, near.shape[1])
        near[lost], low[lost], outer[lost] = again
    return Closest(near, low, outer), error, needed


def _cut(whole: np.ndarray, parts: int, dtype: type) -> np.ndarray:
    """Vectors as ``rows x parts x components``; a width that doesn't divide evenly is filled with zeros."""
    filled = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return filled.reshape(len(whole), parts, -1).astype(dtype)


def _pack(columns: list[np.ndarray], dtype: str) -> pa.Array:
    """One binary value per row from arrays with a row per row."""
    joined = np.ascontiguousarray(np.stack(columns, 1).astype(dtype)).reshape(len(columns[0]), -1)
    return pa.array([row.tobytes() for row in joined], pa.binary())


def _unpack(column: pa.Array, dtype: str, parts: int) -> np.ndarray:
    """What :func:`_pack` packed, as ``rows x parts x values``."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype).astype(np.int64)
    return values.reshape(len(column), parts, -1)


_STATE = "whole array<long>, near binary, low binary, outer binary, error long, needed int"
_NAMES = ["kept", "whole", "near", "low", "outer", "error", "needed"]


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, kept: int, dtype: type) -> DataFrame:
    """One round's assignment of every part; ``moved`` is None where nothing is stored yet."""
    parts = len(books)
    held = books.astype(dtype)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, CHUNK_ROWS):
                batch = whole_batch.slice(at, CHUNK_ROWS)
                points = _cut(matrix(batch.column(1)), parts, dtype)
                if moved is not None:
                    near, low, outer = (_unpack(batch.column(i), d, parts) for i, d in ((2, "<u2"), (3, "<i4"), (4, "<i4")))
                found, error, needed = [], 0, np.ones(len(points), np.int64)
                for p in range(parts):
                    if moved is None:
                        closest, own = measure_all(points[:, p], held[p], kept)
                    else:
                        closest, own, looked = measure_doubtful(
                            points[:, p], held[p], moved[p], Closest(near[:, p], low[:, p], outer[:, p, 0]), kept)
                        needed = np.maximum(needed, looked)
                    found.append(closest)
                    error = error + own
                yield pa.record_batch(
                    [batch.column(0), batch.column(1), _pack([c.near for c in found], "<u2"),
                     _pack([c.low for c in found], "<i4"), _pack([c.outer for c in found], "<i4"),
                     pa.array(error), pa.array(needed.astype(np.int32))], _NAMES)

    columns = _NAMES[:2] if moved is None else _NAMES[:5]
    return rows.select(*columns).transform(
        map_batches, assign, f"kept {rows.schema['kept'].dataType.simpleString()}, {_STATE}")


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry as the rounded-down mean of its parts; an unused one stays.

    Tasks add up their rows first, so a task sends one row per entry at most.
    """
    parts, entries, width = books.shape

    def totals() -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)

    def rows_of(count: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(count)
        return pa.record_batch([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                               ["entry", "n", "total"])

    def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = totals()
        for batch in batches:
            if batch.num_rows:
                own = _unpack(batch.column(1), "<u2", parts)[:, :, 0] + np.arange(parts) * entries
                np.add.at(total, own, _cut(matrix(batch.column(0)), parts, np.int64))
                count += np.bincount(own.ravel(), minlength=len(count))
        yield rows_of(count, total)

    def add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = totals()
        for batch in batches:
            if batch.num_rows:
                entry = batch.column(0).to_numpy()
                np.add.at(count, entry, batch.column(1).to_numpy())
                np.add.at(total, entry, matrix(batch.column(2)))
        yield rows_of(count, total)

    schema = "entry long, n long, total array<long>"
    sums = (state.select("whole", "near").transform(map_batches, add_parts, schema)
            .repartition("entry").transform(map_batches, add_totals, schema))
    moved = books.reshape(-1, width).copy()
    for row in sums.collect():  # at most one row per entry
        moved[row.entry] = np.array(row.total) // row.n
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, columns: tuple[str, ...] = ("vec_id",), parts: int = 4, entries: int = 256,
                     rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``columns``, ``code`` (one byte per part) and ``error`` of every vector, and the codebooks.

    ``vectors`` has ``vec_id`` and ``embedding``; ``error`` is the squared
    distance between a vector, scaled to whole numbers, and what its code
    stands for. The codebooks start as the parts of the ``entries`` smallest
    ``vec_id`` and are returned as an array of ``parts x entries x components``.
    :func:`~.integer_vectors.whole_vectors` says which vectors take part; a
    width that ``parts`` doesn't divide is filled with zeros. Repeated rows are
    all coded, ties go to the lower entry, and an empty table gives none.

    Each round is written to the shared folder, so a lost executor repeats
    part of one round only.
    """
    spark = vectors.sparkSession
    columns = tuple(dict.fromkeys(columns))
    rows, width, largest, _ = whole_vectors(vectors, scale, tuple(dict.fromkeys((*columns, "vec_id"))))
    if not width:
        return (rows.select(*(f"kept.{c}" for c in columns), F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")),
                np.zeros((parts, 0, 0), np.int64))
    first = rows.orderBy(F.col("kept.vec_id").asc_nulls_last(), "whole").limit(min(entries, 256)).select("whole").collect()
    books = _cut(np.array([r.whole for r in first], np.int64), parts, np.int64).transpose(1, 0, 2)
    dtype = exact_type(4 * (-(-width // parts)) * (largest + 1) ** 2)
    path = run_dir(spark, "vector-codes")
    kept, moved, state = FIRST_KEPT, None, rows
    for done in range(rounds + 1):
        state = write_table(_assign(state, books, moved, kept, dtype), f"{path}/round-{done}")
        if done == rounds:
            break
        if moved is not None:
            looked = state.agg(F.percentile_approx("needed", 0.9)).head()[0]
            kept = min(kept, max(2, looked))
        before, books = books, _moved_books(state, books)
        squares = ((books - before) ** 2).sum(2)
        moved = _root(squares)
        moved += moved * moved < squares

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            code = _unpack(batch.column(1), "<u2", parts)[:, :, 0]
            yield pa.record_batch([batch.column(0), pa.array([c.tobytes() for c in code.astype(np.uint8)], pa.binary()),
                                   batch.column(2)], ["kept", "code", "error"])

    coded = state.select("kept", "near", "error").transform(
        map_batches, codes, f"kept {state.schema['kept'].dataType.simpleString()}, code binary, error long")
    return coded.select(*(f"kept.{c}" for c in columns), "code", "error"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
