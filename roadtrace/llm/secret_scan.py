"""Finding credentials in texts, and linking the parts of one that stand apart.

Strong patterns (a labelled secret, an access key id, a long hex string) are
reported wherever they stand. Weak ones (an account name, a random-looking
string, an address of a service) are common in harmless text; they are
reported only when complementary parts stand in the same scope: one paragraph,
at most ``SCOPE`` characters apart. The parts are joined as intervals, each
widened by the scope, in order of position.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import map_batches, map_texts, texts

# Kinds in the order in which spans that start together are listed.
STRONG = ("assign", "access", "hex")
WEAK = ("identity", "random", "endpoint")
SCOPE = 300
REDACTED = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_IDENTITY = re.compile(r"""\b(?:client_?id|access_?key_?id|user(?:_?name)?|login|account)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
                       re.IGNORECASE | re.ASCII)
_RANDOM = re.compile(r"(?<![\w+/=-])(?=[a-z+/_-]*[A-Z0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
                     r"[A-Za-z0-9+/_-]{20,}={0,2}(?![\w+/=-])", re.ASCII)
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+|\b(?:host|server|endpoint)\x20*[:=]\x20*[\w.-]+(?::\d+)?",
                       re.IGNORECASE | re.ASCII)

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """``start, end, kind`` of all strong patterns, leftmost and non-overlapping within a kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return found


def _edges(parts: list[Span]) -> tuple[list[int], list[int]]:
    """The starts and the ends of ``parts``, each in order."""
    return sorted(p[0] for p in parts), sorted(p[1] for p in parts)


def _near(part: Span, edges: tuple[list[int], list[int]], text: str) -> bool:
    """Whether a part with one of ``edges`` lies in the scope of ``part`` without overlapping it.

    The gap counts, not the length of either; if the closest part on a side is out of scope, all on that side are.
    """
    def joined(start: int, end: int) -> bool:
        return end - start <= SCOPE and "\n\n" not in text[start:end]

    starts, ends = edges
    before, after = bisect_right(ends, part[0]), bisect_left(starts, part[1])
    return (before > 0 and joined(ends[before - 1], part[0])
            or after < len(starts) and joined(part[1], starts[after]))


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts that complete a credential.

    An account name needs a secret in its scope, a random-looking string an
    account name or access key id, and an address both a secret and an account
    name or access key id. Weak parts inside strong spans are left out.
    """
    weak = {"identity": [(*m.span(), "identity") for m in _IDENTITY.finditer(text)],
            "random": [(*m.span(), "random") for m in _RANDOM.finditer(text)]}
    covered = sorted(strong)
    starts, reach = [c[0] for c in covered], list(accumulate((c[1] for c in covered), max))
    for kind, parts in weak.items():
        weak[kind] = [p for p in parts if not (i := bisect_left(starts, p[1])) or reach[i - 1] <= p[0]]
    names = [*weak["identity"], *(s for s in strong if s[2] == "access")]
    secrets = [*weak["random"], *(s for s in strong if s[2] != "access")]
    if not names or not secrets:
        return []
    at_names, at_secrets = _edges(names), _edges(secrets)
    found = [p for p in weak["identity"] if _near(p, at_secrets, text)]
    found += [p for p in weak["random"] if _near(p, at_names, text)]
    ends = ((*m.span(), "endpoint") for m in _ENDPOINT.finditer(text))
    return found + [p for p in ends if _near(p, at_names, text) and _near(p, at_secrets, text)]


def secret_spans(text: str) -> list[Span]:
    """All reported spans by start, then kind."""
    strong = strong_spans(text)
    order = STRONG + WEAK
    return sorted(strong + linked_spans(text, strong), key=lambda s: (s[0], order.index(s[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is an array of ``kind, start, end`` in characters, the end
    exclusive, ordered by start and then kind; it is empty where nothing is
    found and for a null text. Each row gets its own result, also if it repeats
    another. Other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[{"kind": k, "start": s, "end": e} for s, e, k in secret_spans(t)] for t in texts(batch.column(1))]
        return pa.record_batch([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_texts(docs, ["doc_id", "text"],
                     "doc_id long, spans array<struct<kind: string, start: long, end: long>>", convert)


def span_text(spans, kinds: tuple[str, ...] | None = None):
    """The column ``spans`` as ``kind:start:end`` joined by commas, of the given kinds only."""
    if kinds:
        spans = F.filter(spans, lambda s: s.kind.isin(*kinds))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def count_kind(spans, kind: str):
    """How many of ``spans`` are of one kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def redact(text: str) -> str:
    """The text with every reported span, or run of overlapping ones, replaced by a mark."""
    out, done = [], 0
    merged: list[list[int]] = []
    for start, end, _ in secret_spans(text):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for start, end in merged:
        out += [text[done:start], REDACTED]
        done = end
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with secrets replaced in ``text``, and ``n_chars``, if there, set anew.

    A text without secrets, a null one among them, stays as it is.
    """
    def run(batches):
        for batch in batches:
            column = batch.schema.get_field_index("text")
            clean = [None if t is None else redact(t) for t in (v.as_py() for v in batch.column(column))]
            yield batch.set_column(column, "text", pa.array(clean, pa.string()))
    out = docs.transform(map_batches, run, docs.schema)
    changed = "n_chars" in docs.columns
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if changed else out
