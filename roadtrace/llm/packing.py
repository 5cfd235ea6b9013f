"""Packing documents into training sequences of several permitted lengths by best fit."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import map_batches

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# A sequence costs its length and, for its own start and padding mask, as much as this many tokens.
SEQUENCE_COST = 16
# In a sequence of this length attention costs as much as all else (six times a model width of 4,096).
EVEN_LENGTH = 24_576
# Documents that one task packs together: enough for nearly full bins, few enough for its memory.
DOCS_PER_GROUP = 50_000
# Stands for a missing document id while a group is packed.
_NO_ID = -2**63


class Placed(NamedTuple):
    """Where each piece lies, and the capacity that each bin needs in the end."""

    bin: np.ndarray
    offset: np.ndarray
    capacity: np.ndarray


def sequence_cost(capacity: int) -> float:
    """What training on one sequence costs, in tokens without attention; attention grows with the square."""
    return capacity + SEQUENCE_COST + capacity ** 2 / EVEN_LENGTH


def best_fit(sizes: np.ndarray, capacities: Sequence[int] = CAPACITIES,
             costs: Mapping[int, float] | None = None) -> Placed:
    """Place pieces of the given sizes, the longest first, each in the fullest bin that takes it.

    If none does, a bin opens whose capacity costs least for each token that it
    can be expected to hold: pieces like this one, and in the rest its share of
    those that are short enough. By default a cost is :func:`sequence_cost`, so
    long sequences are kept for long pieces. In the end each bin shrinks to the smallest capacity that
    holds its contents.
    """
    capacities = sorted(capacities)
    costs = costs or {c: sequence_cost(c) for c in capacities}
    order = np.argsort(-sizes, kind="stable")
    left = int(sizes.sum())
    rising = sizes[order[::-1]].tolist()
    total = [0, *np.cumsum(rising).tolist()]

    def held(capacity: int, size: int, pieces: int) -> float:
        """Expected contents of a bin that opens for a piece of ``size``, the longest of ``pieces`` to be placed."""
        alike = capacity // size
        rest = capacity - alike * size
        short = bisect_right(rising, rest, 0, pieces)
        return min(alike * size + min(rest, total[short] * alike / (pieces - short)), size + left)

    where, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    opened: list[int] = []
    rooms: list[int] = []  # distinct free sizes in order
    bins: dict[int, list[int]] = {}  # the bins with each
    for done, i in enumerate(order.tolist()):
        size = int(sizes[i])
        left -= size
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = bins[room].pop()
            if not bins[room]:
                del bins[room]
                rooms.pop(at)
        else:
            fitting = (c for c in capacities if c >= size)
            room = min(fitting, key=lambda c: (costs[c] / held(c, size, len(sizes) - done) if size else costs[c], c))
            chosen = len(used)
            used.append(0)
            opened.append(room)
        where[i], offset[i] = chosen, used[chosen]
        used[chosen] += size
        if room > size:
            if room - size not in bins:
                insort(rooms, room - size)
            bins.setdefault(room - size, []).append(chosen)
    shrunk = np.array(capacities)[np.searchsorted(capacities, used)] if used else np.empty(0, np.int64)
    return Placed(where, offset, shrunk.astype(np.int64))


def pack_documents(lengths: DataFrame, capacities: Sequence[int] = CAPACITIES,
                   end_tokens: int = 1, docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Pack every token of ``lengths`` (``doc_id``, ``n_tokens``) into sequences.

    Each document is followed by ``end_tokens`` ids that close it, so an empty
    one takes that much room; a null length counts as 0. A document longer than
    the largest capacity is cut into pieces of that size and a rest. Returns one
    row per piece: ``bin_id``, the bin's ``capacity``, the piece's ``offset`` in
    it, ``doc_id``, and the piece's ``start`` and ``n_tokens`` in the document.
    Rows that repeat a doc_id, or have none, are packed each; an empty table gives no rows.

    Documents are dealt at random to groups that are packed apart; a group loses
    at most a few partly filled bins, whatever the number of documents.
    """
    groups = max(1, -(-lengths.count() // docs_per_group))
    longest = max(capacities)

    def pack(doc_ids: np.ndarray, sizes: np.ndarray, group: int) -> pa.RecordBatch:
        order = np.lexsort((doc_ids, sizes))
        doc_ids, sizes = doc_ids[order], sizes[order]
        pieces = -(-sizes // longest)
        row = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
        size = np.minimum(longest, sizes[row] - start)
        placed = best_fit(size, capacities)
        return pa.record_batch(
            [pa.array((group << 32) + placed.bin), pa.array(placed.capacity[placed.bin]), pa.array(placed.offset),
             pa.array(doc_ids[row], mask=doc_ids[row] == _NO_ID), pa.array(start), pa.array(size)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            group, doc_ids, sizes = (c.to_numpy() for c in batch.columns)
            for g in np.unique(group).tolist():
                for older in [h for h in held if h != g]:
                    yield pack(*map(np.concatenate, zip(*held.pop(older))), older)
                held.setdefault(g, []).append((doc_ids[group == g], sizes[group == g]))
        for g, rows in held.items():
            yield pack(*map(np.concatenate, zip(*rows)), g)

    names = ["bin_id", "capacity", "offset", "doc_id", "start", "n_tokens"]
    size = F.coalesce(F.col("n_tokens"), F.lit(0)) + end_tokens
    dealt = lengths.select(F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(groups)).cast("int").alias("group"),
                           F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), size.cast("long").alias("size")).where("size > 0")
    return (dealt.repartitionById(groups, F.col("group")).sortWithinPartitions("group")
            .transform(map_batches, run, ", ".join(f"{n} long" for n in names)))
