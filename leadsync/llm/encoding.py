"""Tokenisation of many texts with a word cache.

Byte-pair encoders never merge across the start of a run of white space, nor
across a single space before a word, so a text's ids are those of its pieces
(white space, then a word) in a row. Words repeat far more often than texts: each
distinct piece goes through the tokenizer once and its ids are then gathered with
numpy.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np

# Unicode White_Space, as the tokenizers' own split patterns understand it
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_TEXT_CHARS_AT_ONCE = 2_000_000
_WORDS_AT_ONCE, _WORDS_JOINED = 2_000, 50


def _pieces(text: str) -> list[str]:
    """The text's pieces as cache keys: a word stands for itself after a space, any other piece follows a space."""
    if "  " in text:
        return [p[1:] if p[0] == " " and " " not in p[1:] else " " + p for p in _PIECE.findall(text)]
    words = text.split(" ")
    words[0] = " " + words[0]
    return words


class CachedEncoder:
    """Encodes texts with a ``tokenizers`` file, keeping the ids of up to ``max_words`` pieces.

    A full cache keeps the half that it met first, which has most of the frequent
    pieces, so a worker's memory stays bounded.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = self._tokenizer.get_added_tokens_decoder().items()
        self._mark = next(((i, t.content) for i, t in special if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)), None)
        self._max_words = max_words
        self._slot: dict[str, int] = {}
        self._ids = array("I")
        self._starts = array("q", [0])

    def _shorten(self, words: int) -> None:
        self._slot = dict(islice(self._slot.items(), words))
        self._starts = self._starts[: words + 1]
        self._ids = self._ids[: self._starts[-1]]

    def _add(self, words: list[str]) -> None:
        for first in range(0, len(words), _WORDS_AT_ONCE):
            ids, counts = self._tokenized([word[1:] if word[:1] == " " else " " + word for word in words[first : first + _WORDS_AT_ONCE]])
            self._starts.frombytes((self._starts[-1] + np.cumsum(counts)).tobytes())
            self._ids.frombytes(ids.tobytes())
        self._slot.update(zip(words, range(len(self._slot), len(self._slot) + len(words)), strict=True))

    def _tokenized(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row and each piece's number of ids.

        The tokenizer takes far longer for many short texts than for a few long
        ones, so pieces are joined by a special token, at which it cuts any text.
        """
        if self._mark:
            mark_id, mark = self._mark
            joined = [mark.join([*pieces[i : i + _WORDS_JOINED], ""]) for i in range(0, len(pieces), _WORDS_JOINED)]
            ids = np.fromiter(chain.from_iterable(e.ids for e in self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)), np.uint32)
            ends = np.flatnonzero(ids == mark_id)
            if len(ends) == len(pieces):  # else a piece has the special token in it
                return ids[ids != mark_id], np.diff(ends, prepend=-1) - 1
        found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32) and each text's number of ids."""
        if len(self._slot) > self._max_words:
            self._shorten(self._max_words // 2)
        pieces = [_pieces(text) for text in texts]
        flat = list(chain.from_iterable(pieces))
        slots = np.fromiter(map(self._slot.get, flat, repeat(-1)), np.int64, len(flat))
        missing = np.flatnonzero(slots < 0).tolist()
        if missing:
            self._add(list({flat[i] for i in missing}))
            slots[missing] = [self._slot[flat[i]] for i in missing]
        starts, ids = np.frombuffer(self._starts, np.int64), np.frombuffer(self._ids, np.uint32)
        first, length = starts[slots], starts[slots + 1] - starts[slots]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        out = ids[np.arange(total) + np.repeat(first - ends + length, length)] if total else np.zeros(0, np.uint32)
        bounds = np.cumsum([0, *map(len, pieces)])
        return out, np.diff(np.concatenate([[0], ends])[bounds])


_ENCODERS: dict[str, CachedEncoder] = {}


def encoder(path: str) -> CachedEncoder:
    """The worker process's encoder for a tokenizer file; its cache serves all tasks of the process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = CachedEncoder(path)
    return _ENCODERS[path]


def text_runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Cuts a batch into runs [first, last) of about two million characters, to bound memory."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _TEXT_CHARS_AT_ONCE:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)
