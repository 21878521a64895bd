"""Vectorized word tables over Arrow text columns.

A text column of an Arrow batch is one run of UTF-8 bytes.  Words are found,
lower-cased and hashed on that run with numpy, without a Python object per
word, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_BYTES = np.arange(256)
#: Bytes of words separated by white space: all but U+0020 and U+0009..U+000D.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of lower-cased words of letters and digits: 0-9, a-z and all non-ASCII.
LETTER_OR_DIGIT = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
#: Bytes of lines.
NOT_NEWLINE = _BYTES != 0x0A
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 64), _BASE)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class TextSlice:
    """The bytes of some consecutive texts; text i spans offsets[i]:offsets[i + 1]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def lowered(self) -> TextSlice:
        """The same texts with A-Z in lower case."""
        return TextSlice(self.first_row, _LOWER[self.data], self.offsets)


@dataclass
class Words:
    """One entry per word, in text order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    prefix: np.ndarray | None = None


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of about ``max_bytes``; a longer text is a slice of its own.

    A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, where, buffer = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextSlice(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def find_words(texts: TextSlice, is_word: np.ndarray, prefix_bytes: int = 0) -> Words:
    """The maximal runs of word bytes in every text, each with a 64-bit hash.

    With ``prefix_bytes`` a second hash covers only that many leading bytes.
    """
    inside = is_word[texts.data]
    n = len(inside)
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    codes = _BYTE_CODES[texts.data[inside]] * _powers(int(length.max()))[place]
    prefix = None
    if prefix_bytes:
        prefix = mix(np.add.reduceat(np.where(place < prefix_bytes, codes, np.uint64(0)), first) + np.uint64(1))
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    return Words(text, start, end, mix(np.add.reduceat(codes, first)), prefix)


def run_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next one."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, length)
    return mix(np.add.reduceat(_BYTE_CODES[data] * _powers(int(length.max()))[place], starts))


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, with the index of each first word."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = np.zeros(n, np.uint64)
    for i in range(size):
        code = mix(code * _BASE + words.code[i:i + n])
    at = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return code[at], at
