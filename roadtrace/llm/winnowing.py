"""Document fingerprints by winnowing.

All runs of ``k`` characters are hashed; of every ``window`` consecutive
hashes the smallest is chosen, the rightmost one on ties, and kept with its
position. Two texts that share a passage of ``window + k - 1`` characters or
more are sure to share a chosen hash, and none shorter than ``k`` counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .corpus import map_batches, shard_bounds

K, WINDOW = 16, 32
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_CHUNK + 4096, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(_CHUNK + 4096, pow(_BASE, -1, 1 << 64), np.uint64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def _hashes(chars: np.ndarray, k: int) -> np.ndarray:
    """32-bit rolling hashes of all ``k``-grams, from differences of one running sum."""
    total = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * _INVERSES[:len(chars)], out=total[1:])
    rolled = (total[k:] - total[:-k]) * _POWERS[:len(chars) - k + 1]
    rolled ^= rolled >> np.uint64(32)
    return (rolled * _SPREAD) >> np.uint64(32)


def winnow(text: str, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes (32 bits) and their positions, in text order.

    An empty text has none; one shorter than ``k`` counts as a single gram, and
    one with fewer grams than ``window`` has one window. Long texts are worked
    through in overlapping chunks, so memory doesn't grow with them.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    k = min(k, len(chars))
    if not k:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    window = min(window, len(chars) - k + 1)
    chosen = []
    for at in range(0, len(chars) - k - window + 2, _CHUNK):
        grams = _hashes(chars[at:at + _CHUNK + window + k - 2], k)
        # Smaller is better; of equal hashes the later position makes the smaller key.
        low = (grams << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(grams), dtype=np.uint64))
        width = 1
        while width < window:
            step = min(width, window - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        low = low[np.concatenate([[True], low[1:] != low[:-1]])]
        position = at + (np.uint64(0xFFFFFFFF) - (low & np.uint64(0xFFFFFFFF))).astype(np.int64)
        if chosen and chosen[-1][1][-1] == position[0]:
            low, position = low[1:], position[1:]
        if len(low):
            chosen.append(((low >> np.uint64(32)).astype(np.uint32), position))
    hashes, positions = zip(*chosen)
    return np.concatenate(hashes), np.concatenate(positions)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two fingerprints' distinct hashes, from 0 to 1; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def digest(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A short name of a whole fingerprint: equal for equal hashes at equal positions."""
    return hashlib.sha256(hashes.astype("<u4").tobytes() + positions.astype("<i8").tobytes()).hexdigest()


def fingerprints(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """``doc_id, hashes, positions`` of every whole text; a null text has an empty fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(t.as_py() or "", k, window) for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())),
                 pa.array([p for _, p in found], pa.list_(pa.int64()))], ["doc_id", "hashes", "positions"])
    return docs.select("doc_id", "text").transform(
        map_batches, run, "doc_id long, hashes array<long>, positions array<long>")


def compare_with_next(docs: DataFrame, k: int = K, window: int = WINDOW) -> DataFrame:
    """Fingerprint every text, its edited form and the next one, in ascending doc_id.

    The edited form has the text's last ``n_chars // 2`` characters replaced by
    the first as many of the next document (all of a shorter one); the last
    document is followed by the first. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    Null texts count as empty, rows that repeat a doc_id follow each other by
    text, a single document follows itself, and an empty table gives an empty
    result. Other columns are ignored.

    Documents are dealt to ranges of ids, and each range also gets the first
    document of the next, so every task can walk through its own in order.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    first = docs.agg(F.min("doc_id")).head()[0]
    bounds = shard_bounds(docs, "doc_id", int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = [b for b in bounds if b != first]
    starts = np.array(bounds)

    @arrow_udf("int")
    def shard(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, ids.to_numpy(zero_copy_only=False), "right"), pa.int32())

    opens = F.col("doc_id") == F.when(F.col("shard") == 0, F.lit(first)).otherwise(
        F.element_at(F.lit(bounds or [0]).cast("array<long>"), F.greatest("shard", F.lit(1))))
    dealt = docs.withColumn("shard", shard("doc_id")).select(
        "doc_id", "text", F.explode(F.when(opens, F.array(
            F.struct(F.col("shard"), F.lit(False).alias("guest")),
            F.struct(F.expr(f"if(shard = 0, {len(bounds)}, shard - 1)").alias("shard"), F.lit(True).alias("guest")),
        )).otherwise(F.array(F.struct(F.col("shard"), F.lit(False).alias("guest"))))).alias("to"))
    placed = (dealt.select("to.shard", "to.guest", "doc_id", "text")
              .repartitionById(len(bounds) + 1, F.col("shard"))
              .sortWithinPartitions("shard", "guest", "doc_id", "text"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
        last = None
        for batch in batches:
            for guest, doc_id, text in zip(*(batch.column(c) for c in ("guest", "doc_id", "text"))):
                text = text.as_py()
                if last:
                    yield *last, text
                last = None if guest.as_py() else (doc_id.as_py(), text)
                if last is None:
                    return

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, own = [], None
        for doc_id, text, following in pairs(batches):
            own = own or winnow(text, k, window)
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            changed, after = winnow(edited, k, window), winnow(following, k, window)
            rows.append((doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                         digest(*own), digest(*changed), likeness(own[0], changed[0]), likeness(own[0], after[0])))
            own = after
            if len(rows) == 1000:
                yield pa.record_batch(list(map(pa.array, zip(*rows))), names)
                rows = []
        for _ in batches:  # only guests are left
            pass
        if rows:
            yield pa.record_batch(list(map(pa.array, zip(*rows))), names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return placed.transform(map_batches, run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double")
