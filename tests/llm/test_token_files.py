"""Ids come back from compact token files as they went in."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import made_up
from linetally.llm import token_files
from linetally.llm.encoding import tokenizer_file
from linetally.llm.huffman import HuffmanCode, code_lengths


def plain_huffman_bits(counts: list[int]) -> int:
    heap = [c for c in counts if c]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_lengths_are_the_best_possible():
    counts = np.random.default_rng(1).zipf(1.3, 500).clip(0, 10**6)
    assert int((counts * code_lengths(counts, 40)).sum()) == plain_huffman_bits(counts.tolist())


@pytest.mark.parametrize("counts", [[], [0, 0], [0, 9], [3, 0, 5], [1] * 64, [2**i for i in range(40)], [1] * 1000 + [10**12]])
def test_lengths_are_limited_and_decodable(counts):
    counts = np.array(counts, np.int64)
    lengths = code_lengths(counts, 12)
    assert lengths.max(initial=0) <= 12 and ((lengths > 0) == (counts > 0)).all()
    assert (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    ids = np.repeat(np.flatnonzero(counts), 3)
    np.random.default_rng(0).shuffle(ids)
    code = HuffmanCode(lengths)
    assert code.decode(*code.encode(ids), len(ids)).tolist() == ids.tolist()


def test_any_checkpoint_starts_the_decoder():
    rng = np.random.default_rng(4)
    ids = rng.zipf(1.4, 5000) % 300
    code = HuffmanCode(code_lengths(np.bincount(ids)))
    stream, checkpoints = code.encode(ids)
    assert code.decode(stream, checkpoints[3:5], 512).tolist() == ids[3 * 256:5 * 256].tolist()


def test_documents_come_back(spark, scratch, monkeypatch):
    rng = random.Random(2)
    texts = {i * 3 - 40: value for i, value in enumerate(made_up.ODD_TEXTS * 3 + [made_up.text(rng, n) for n in (5, 50, 20_000, 7) * 5])}
    path = tokenizer_file("byte_bpe_50k.json")
    files = token_files.write_token_files(made_up.documents(spark, texts), path, f"{scratch}/tokens")
    found = made_up.table_of(token_files.read_token_files(files), "doc_id", "start", "n_tokens", "ids")
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc in sorted(texts):
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert found[doc][:2] == (start, len(ids))
        assert np.frombuffer(found[doc][2], "<u4").tolist() == ids
        start += len(ids)
    assert len(found) == len(texts)
    assert [row.path for row in files.orderBy("first_doc").collect()] == sorted(row.path for row in files.collect())


def test_empty_table(spark, scratch):
    files = token_files.write_token_files(made_up.documents(spark, {}), tokenizer_file("byte_bpe_50k.json"), f"{scratch}/none")
    assert token_files.read_token_files(files).count() == 0


def test_other_files_are_refused(spark, scratch):
    with open(f"{scratch}/other", "wb") as file:
        file.write(b"something else entirely")
    with pytest.raises(Exception, match="is not a token file"):
        token_files.read_token_files(spark.createDataFrame([(f"{scratch}/other",)], "path string")).count()
