"""Token ids of whole texts from a tokenizer file, each distinct word encoded once per worker.

A byte-level tokenizer splits a text before every single space that stands
between two other characters, whatever surrounds it. The parts between such
spaces can therefore be encoded apart and remembered: natural text repeats
most of them. A part that is one word, or a word and a mark, is even a single
unit to the tokenizer, which its model takes without the splitting around it.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np

_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LONGEST_KEPT = 64
# Marks that form one unit after a word; an apostrophe may belong to what follows.
_MARKS = ".,;:!?#$%&*+-/<=>@^_`|~()[]{}\"\\"
_MOST_MARKS = 10_000
# Byte-level vocabularies write a printable Latin-1 byte as itself and the others as 256, 257, ...
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))


class Recent(dict):
    """A dictionary of bounded size that keeps what is in use.

    Full, it starts anew and sets the old entries aside; those asked for again
    come back, and the others go when it is full the next time.
    """

    def __init__(self, most: int):
        self._most = most
        self._older: dict = {}

    def recall(self, key):
        """The value of a key that isn't in the current entries, or None."""
        value = self._older.get(key)
        return None if value is None else self.keep(key, value)

    def keep(self, key, value):
        if len(self) >= self._most:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class TokenEncoder:
    """Encodes texts with the tokenizer in ``path`` into ids packed as ``dtype``."""

    def __init__(self, path: str, kept_parts: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._by_words = self._splits_before_spaces()
        self._model = self._tokenizer.model
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._packed = [i.to_bytes(self.dtype.itemsize, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._newline = self._pack(["\n"])[0]
        self._marks: dict[str, bytes] = {}
        self._kept = Recent(kept_parts)  # parts after a space, with the ids of that space
        self._starts = Recent(kept_parts // 8)  # words at the start of a line

    def _splits_before_spaces(self) -> bool:
        """Whether the tokenizer is byte-level with the usual split pattern and nothing around it."""
        import json

        spec = json.loads(self._tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        return (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                and not split.get("add_prefix_space") and spec.get("normalizer") is None
                and not spec.get("truncation") and not spec.get("padding")
                and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                                or t["content"].isalpha()
                            for t in spec.get("added_tokens", [])))

    def incomplete_tokens(self) -> np.ndarray:
        """For every id of a byte-level vocabulary, whether it stands for bytes that form no whole characters."""
        byte_of = {chr(b): b for b in _PRINTABLE} | {chr(c): b for b, c in _BYTE_CHARS.items()}
        incomplete = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, number in self._tokenizer.get_vocab().items():
            if all(c in byte_of for c in token):
                incomplete[number] = "\ufffd" in bytes(byte_of[c] for c in token).decode(errors="replace")
        return incomplete

    def _pack(self, parts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [array(self._code, e.ids).tobytes() for e in found]

    def _word(self, word: str) -> bytes:
        """The ids of a word of letters only, or of a space and one."""
        if word.isascii():  # but for a space in front, letters are written as they are
            unit = word.replace(" ", "\u0120", 1)
        else:
            unit = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return b"".join([self._packed[t.id] for t in self._model.tokenize(unit)])

    def _part(self, part: str, before: str) -> bytes:
        """The ids of a part without white space at its ends; ``before`` is the space before it, or nothing."""
        if "\n" not in part:
            return self._line(part, before)
        first, *lines = part.split("\n")
        if first != first.rstrip() or any(not line or line != line.strip() for line in lines):
            return self._pack([before + part])[0]
        return self._newline.join([self._line(first, before), *(self._line(line, "") for line in lines)])

    def _line(self, line: str, before: str) -> bytes:
        """The ids of a part within one line. A word and the marks after it are units of their own."""
        word = line.rstrip(_MARKS)
        kept = self._kept if before else self._starts
        alone = word.isalpha()
        if not alone:  # what ends in other marks may form one unit with these
            word = line
        ids = kept.get(word) or kept.recall(word)
        if ids is None:
            ids = self._word(before + word) if alone else self._pack([before + word])[0]
            if len(word) <= _LONGEST_KEPT:
                kept.keep(word, ids)
        if len(word) == len(line):
            return ids
        marks = line[len(word):]
        after = self._marks.get(marks)
        if after is None:
            after = self._pack([marks])[0]
            if len(self._marks) < _MOST_MARKS:
                self._marks[marks] = after
        return ids + after

    def encode(self, text: str) -> bytes:
        """The ids of the whole text as packed little-endian integers."""
        if not text:
            return b""
        if not self._by_words:
            return self._pack([text])[0]
        first, *parts = text.split(" ")
        ids = list(map(self._kept.get, parts))
        if not first or first[-1].isspace():
            return self._encode_uneven(text)
        at = -1
        for _ in range(ids.count(None)):
            at = ids.index(None, at + 1)
            part = parts[at]
            if not part or part != part.strip():
                return self._encode_uneven(text)
            word = part.rstrip(_MARKS)
            known, after = self._kept.get(word), self._marks.get(part[len(word):])
            # Marks after a letter or number are a unit of their own.
            ids[at] = known + after if known and after and word[-1].isalnum() else self._part(part, " ")
        return self._part(first, "") + b"".join(ids)

    def _encode_uneven(self, text: str) -> bytes:
        """Texts with runs of white space: split only at spaces inside running text."""
        parts = _INNER_SPACE.split(text)
        return b"".join(self._pack([parts[0], *(" " + p for p in parts[1:])]))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The worker's encoder for ``path``; Python workers live on from task to task."""
    return TokenEncoder(path)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
