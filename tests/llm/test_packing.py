"""Every id of every document lies in exactly one place of one window."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import made_up
from linetally.llm.encoding import WordwiseEncoder, tokenizer_file
from linetally.llm.packing import _pack_group, difference, pack, pack_documents


def test_differencing_is_near_even():
    sizes = np.random.default_rng(3).integers(1, 1000, 300)
    place, fullest = difference(sizes, 20)
    sums = np.bincount(place, sizes, 20)
    assert sums.sum() == sizes.sum() and sums.max() == fullest
    assert sums.max() - sums.min() < 0.02 * sums.mean()


@pytest.mark.parametrize("sizes", [[1], [10] * 7, [6] * 9, [10, 1], list(range(1, 11)), [4, 4, 4, 3, 3, 3]])
def test_windows_are_added_until_all_fit(sizes):
    place = pack(np.array(sizes), 10)
    sums = np.bincount(place, sizes)
    assert sums.max() <= 10 and sums.sum() == sum(sizes)


def test_pieces_hold_all_ids(spark):
    rng = random.Random(7)
    texts = dict(enumerate(made_up.ODD_TEXTS * 2))
    for n in (5, 30, 63, 64, 200, 900) * 5:
        texts[len(texts)] = made_up.text(rng, n)
    path, window = tokenizer_file("word_bpe_49k.json"), 256
    pieces = pack_documents(made_up.documents(spark, texts), path, end_id=2, window=window).collect()
    tokenizer = Tokenizer.from_file(path)
    of_document, of_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_document[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4")))
        of_window[p.sequence_id].append((p.offset, p.length))
        assert p.length == len(p.ids) // 4
    for doc, value in texts.items():
        parts = sorted(of_document[doc], key=lambda x: x[0])
        ids = tokenizer.encode(value or "", add_special_tokens=False).ids + [2]
        assert np.concatenate([part for _, part in parts]).tolist() == ids
        assert [start for start, _ in parts] == np.cumsum([0, *(len(part) for _, part in parts)])[:-1].tolist()
    for places in of_window.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= window


def test_very_many_short_documents_need_little_memory():
    ids = np.zeros(1, np.uint16)
    documents = [(i, ids) for i in range(200_000)]
    tracemalloc.start()
    packed, next_id = _pack_group(documents, 4096, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6 and packed.num_rows == 200_000
    assert next_id <= 1.03 * 200_000 / 4096


def test_empty_table(spark):
    assert pack_documents(made_up.documents(spark, {}), tokenizer_file("word_bpe_49k.json"), end_id=2).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_encoding_equals_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        encoder = WordwiseEncoder(file.read())
    tokenizer, rng = Tokenizer.from_file(path), random.Random(13)
    pieces = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "a", "It's", "don't", "I'LL", "x.", "3.14", "1,000", "é", "漢字", "ß", ".", ",", "...", "<|endoftext|>", "</w>",
              " ", "　", " ", "\x1c", "\x85", "\0", "İstanbul", "é", "ﬁ", "'s", "_", "#!", "😀", "<b>", "a.b", "I", "​", "ǅ", "Σ"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(20_000)]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, whole in zip(texts, (ids for _, ids in encoder.encode_column(pa.array(texts))), expected):
        assert ids.tolist() == whole.ids, repr(text)
