"""SentencePiece encoding and decoding by a streaming Viterbi search.

The best segmentation of a text has the highest sum of piece scores. The
search walks over the text once. A position can only be reached from the last
``longest piece`` positions, so only their scores are kept; whenever the paths
back from all of them meet in one boundary, the ids before it are final and
are handed out.

Pieces that hold a space mark hold it in front. So every mark after another
character is such a boundary, and words between them can be remembered.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .corpus import map_texts, texts

SPACE = "▁"
_SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_LONGEST_KEPT = 64
# How far below the worst piece a character without one scores.
_UNKNOWN_PENALTY = 10.0


class PieceEncoder:
    """Pieces and scores of a SentencePiece model file, whose normalization must be the identity."""

    def __init__(self, path: str, kept_words: int = 400_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                         or model.is_unused(i))]
        self.scores = [model.get_score(i) for i in ids]
        self.unknown_id = model.unk_id()
        # Pieces by their characters, one after the other; "" leads to the piece that ends there.
        self.pieces: dict = {}
        # Neighbours within pieces: between any others, every path has a boundary.
        self.pairs: set[str] = set()
        for i in usable:
            piece, node = model.id_to_piece(i), self.pieces
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = i
            self.pairs.update(map("".join, zip(piece, piece[1:])))
        self.longest = max(len(model.id_to_piece(i)) for i in usable)
        self.by_words = not any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in usable)
        self.unknown_score = min(self.scores[i] for i in usable) - _UNKNOWN_PENALTY
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                      else b"" if model.is_control(i)
                      else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self._kept_words = kept_words
        self._kept: dict[str, bytes] = {}

    def search(self, text: str) -> Iterator[list[int]]:
        """Ids of the best path through ``text`` in final runs; of equal paths the one with the longer last piece."""
        pieces, scores, longest, unreached = self.pieces, self.scores, self.longest, float("-inf")
        # Best scores of this position and the next ones, and the last step to each position since ``done``:
        # the piece, shifted, with its length.
        best = [0.0] + [unreached] * longest
        back: dict[int, int] = {}
        done, test_at = 0, 4 * longest
        for at in range(len(text)):
            here = best.pop(0)
            best.append(unreached)
            node, length, single = pieces, 0, False
            for char in text[at:at + longest]:
                node = node.get(char)
                if node is None:
                    break
                length += 1
                piece = node.get("")
                if piece is not None:
                    single = single or length == 1
                    score = here + scores[piece]
                    if score > best[length - 1]:
                        best[length - 1] = score
                        back[at + length] = piece << 8 | length
            if not single and here + self.unknown_score > best[0]:
                best[0] = here + self.unknown_score
                back[at + 1] = -1 << 8 | 1
            if at + 1 >= test_at:
                met = self._meeting([at + 1 + i for i, score in enumerate(best) if score > unreached], back, done)
                if met > done:
                    yield self._path(text, back, done, met)
                    back = {end: step for end, step in back.items() if end > met}
                    done = met
                # Paths that haven't met are followed again only once twice as much is open.
                test_at = done + max(4 * longest, 2 * (at + 1 - done))
        if len(text) > done:
            yield self._path(text, back, done, len(text))

    @staticmethod
    def _meeting(reached: list[int], back: dict[int, int], done: int) -> int:
        """The last boundary that the paths of all open positions share."""
        open_ = set(reached)
        while len(open_) > 1:
            last = max(open_)
            open_.remove(last)
            open_.add(last - (back[last] & 255) if last > done else done)
        return open_.pop()

    def _path(self, text: str, back: dict[int, int], start: int, end: int) -> list[int]:
        out: list[int] = []
        while end > start:
            piece, length = back[end] >> 8, back[end] & 255
            if piece >= 0:
                out.append(piece)
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in reversed(text[end - length:end].encode("utf-8", "replace"))]
            else:
                out.append(self.unknown_id)
            end -= length
        return out[::-1]

    def _ids(self, segment: str) -> bytes:
        found = self._kept.get(segment)
        if found is None:
            cuts = [i for i, pair in enumerate(map(add, segment, segment[1:]), 1) if pair not in self.pairs]
            if cuts:
                found = b"".join([self._ids(segment[i:j]) for i, j in zip([0, *cuts], [*cuts, len(segment)])])
            else:
                found = b"".join([array("i", run).tobytes() for run in self.search(segment)])
            if len(segment) <= _LONGEST_KEPT:
                if len(self._kept) >= self._kept_words:
                    self._kept.clear()
                self._kept[segment] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, which gets a space in front as the model's training texts did."""
        if not text:
            return np.empty(0, "<i4")
        marked = SPACE + text.replace(" ", SPACE)
        segments = _SEGMENT.findall(marked) if self.by_words else [marked]
        return np.frombuffer(b"".join(map(self._ids, segments)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text behind :meth:`encode`'s ids."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for the model in ``path``."""
    return PieceEncoder(path)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_pieces, ids, restored`` for every row of ``docs`` (``doc_id``, ``text``).

    ``restored`` says whether the ids decode to the very text. They do but for
    texts that hold the space mark U+2581 itself, which reads back as a space.
    Null and empty texts have no ids. Each row gets its own result; other
    columns are ignored.
    """
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = piece_encoder(model)
        ids, restored = [], []
        for text in texts(batch.column(1)):
            ids.append(coder.encode(text))
            restored.append(coder.decode(ids[-1]) == text)
        starts = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        return pa.record_batch(
            [batch.column(0), pa.array(np.diff(starts).astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(ids))), pa.array(restored)],
            ["doc_id", "n_pieces", "ids", "restored"])
    return map_texts(docs, ["doc_id", "text"],
                     "doc_id long, n_pieces long, ids array<int>, restored boolean", convert)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give the empty text."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = piece_encoder(model)
        return pa.record_batch([batch.column(0), pa.array(
            [coder.decode(np.array(ids.as_py() or [], np.int64)) for ids in batch.column(1)], pa.string())],
            ["doc_id", "text"])
    return map_texts(encoded, ["doc_id", "ids"], "doc_id long, text string", convert)
