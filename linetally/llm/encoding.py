"""Token ids of whole texts, with every distinct word encoded once per task."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from linetally.llm.words import TextSlice, run_codes, text_slices

#: Words remembered by a task; twice as many at most are held at a time.
REMEMBERED_WORDS = 200_000
#: Bytes of text that are encoded together.
GROUP_BYTES = 1 << 20

_PLAIN_WORD = re.compile(r" [A-Za-z]+")
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [*range(0x09, 0x0E), *range(0x1C, 0x21)])
_LETTER = np.isin(_BYTES | 0x20, range(0x61, 0x7B)) & (_BYTES < 0x80)
_MARK = np.isin(_BYTES, list(b",."))
#: White space beyond ASCII, in UTF-8.
_WIDE_SPACES = [code.encode() for code in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]
_WIDE_LEAD = np.isin(_BYTES, [code[0] for code in _WIDE_SPACES])


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file to the tasks, which need not see the path."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def piece_starts(texts: TextSlice) -> np.ndarray:
    """Where byte-level and word-level tokenizers always start a new token.

    That is at the start of a text, before a space between two visible
    characters, around a single newline between two, and before a comma or full
    stop that ends a word of letters.  So the ids of the pieces, joined, are
    those of the texts.
    """
    data, n = texts.data, len(texts.data)
    space = _SPACE[data]
    leads = np.flatnonzero(_WIDE_LEAD[data])
    for code in _WIDE_SPACES if len(leads) else ():
        at = leads[leads <= n - len(code)]
        for i, byte in enumerate(code):
            at = at[data[at + i] == byte]
        for i in range(len(code)):
            space[at + i] = True
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    cut = edge.copy()
    if n > 2:
        inner = ~(space[:-2] | space[2:] | edge[1:n - 1] | edge[2:n])
        newline = inner & (data[1:-1] == 0x0A)
        cut[1:n - 1] |= newline | inner & (data[1:-1] == 0x20)
        cut[2:n] |= newline
    if n > 1:
        cut[1:n] |= _MARK[data[1:]] & _LETTER[data[:-1]] & cut[2:] & ~edge[1:n]
    return np.flatnonzero(cut[:n])


class WordwiseEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces it has seen.

    Pieces are known by a 64-bit hash of their bytes: ``_codes`` is sorted, and
    the ids of each lie in ``_ids`` from ``_first`` on.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._ignores_case = self._tokenizer.encode("Aa", add_special_tokens=False).ids == self._tokenizer.encode("aa", add_special_tokens=False).ids
        vocabulary = self._tokenizer.get_vocab()
        self._opens, self._closes = np.zeros((2, max(vocabulary.values(), default=0) + 1), bool)
        for token, i in vocabulary.items():
            self._opens[i], self._closes[i] = token.startswith("Ġ"), token.endswith("</w>")
        self._codes = np.zeros(0, np.uint64)
        self._first, self._size, self._used = np.zeros((3, 0), np.int64)
        self._ids = np.zeros(0, self.id_type)
        self._group = 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each word start, how many there are, and the ids of all words."""
        size, first, ids, held = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        plain = [i for i, word in enumerate(words) if _PLAIN_WORD.fullmatch(word)]
        other = sorted(set(range(len(words))).difference(plain))
        for start in range(0, len(plain), 4096):
            part = plain[start:start + 4096]
            found, cuts = self._encode_plain([words[i] for i in part])
            if len(cuts) != len(part) + 1 or cuts[0] != 0 or cuts[-1] != len(found):
                other += part
                continue
            size[part], first[part] = np.diff(cuts), held + cuts[:-1]
            ids.append(found)
            held += len(found)
        for start in range(0, len(other), 4096):
            part = other[start:start + 4096]
            for i, encoding in zip(part, self._tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False)):
                ids.append(np.array(encoding.ids, self.id_type))
                size[i], first[i] = len(ids[-1]), held
                held += len(ids[-1])
        return first, size, np.concatenate([np.zeros(0, self.id_type), *ids])

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of a space and letters, encoded as one text, which takes half the time.

        The tokens that open or close a word tell where one ends.
        """
        ids = np.array(self._tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, self.id_type)
        if self._closes.any():
            return ids, np.append(0, np.flatnonzero(self._closes[ids]) + 1)
        return ids, np.append(np.flatnonzero(self._opens[ids]), len(ids))

    def _places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each code among the known ones, and whether it is one of them."""
        place = np.minimum(np.searchsorted(self._codes, codes), max(len(self._codes) - 1, 0))
        return place, self._codes[place] == codes if len(self._codes) else np.zeros(len(codes), bool)

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        if len(self._codes) > REMEMBERED_WORDS:  # keep the words used last, and all of the present group
            kept = max(REMEMBERED_WORDS // 2, np.count_nonzero(self._used == self._group))
            keep = np.sort(np.argsort(-self._used, kind="stable")[:kept])
            self._ids = self._ids_at(keep)
            self._codes, self._size, self._used = self._codes[keep], self._size[keep], self._used[keep]
            self._first = np.cumsum(self._size) - self._size
        first, size, ids = self._encode_words(words)
        at = np.searchsorted(self._codes, codes)
        self._codes, self._size = np.insert(self._codes, at, codes), np.insert(self._size, at, size)
        self._first, self._used = np.insert(self._first, at, first + len(self._ids)), np.insert(self._used, at, self._group)
        self._ids = np.append(self._ids, ids)

    def _ids_at(self, places: np.ndarray) -> np.ndarray:
        size = self._size[places]
        end = np.cumsum(size)
        return self._ids[np.repeat(self._first[places] - end + size, size) + np.arange(end[-1] if len(end) else 0)]

    def _encode_slice(self, texts: TextSlice) -> Iterator[np.ndarray]:
        if self._ignores_case:
            texts = texts.lowered()
        self._group += 1
        starts = piece_starts(texts)
        codes, first, piece = np.unique(run_codes(texts.data, starts), return_index=True, return_inverse=True)
        place, known = self._places(codes)
        self._used[place[known]] = self._group
        if not known.all():
            data, new = texts.data.tobytes(), first[~known]
            ends = np.append(starts, len(data))[new + 1]
            self._learn(codes[~known], [data[a:b].decode() for a, b in zip(starts[new].tolist(), ends.tolist())])
            place, _ = self._places(codes)
        pieces = place[piece]
        ids = self._ids_at(pieces)
        before = np.append(0, np.cumsum(self._size[pieces]))[np.searchsorted(starts, texts.offsets)]
        return (ids[a:b] for a, b in zip(before, before[1:]))

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) for every text of an Arrow column; a null text has no ids."""
        for texts in text_slices(column, GROUP_BYTES):
            yield from enumerate(self._encode_slice(texts), texts.first_row)


_ENCODERS: dict[str, WordwiseEncoder] = {}


def task_encoder(tokenizer_json: str) -> WordwiseEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    if tokenizer_json not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[tokenizer_json] = WordwiseEncoder(tokenizer_json)
    return _ENCODERS[tokenizer_json]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
