"""The jobs over a folder of tables return what plain Python finds in the same tables."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import brute_force
import made_up
from conftest import tables
from linetally.llm import boilerplate, decontamination, licenses, near_duplicates, packing, quality, token_files, web_archives
from linetally.llm.encoding import tokenizer_file


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return tables(request.param)


def column_pairs(folder, name, key, value):
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=[key, value])
    return dict(zip(table[key].to_pylist(), table[value].to_pylist()))


def token_ids(folder, name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = column_pairs(folder, "documents", "doc_id", "text")
    return {doc: tokenizer.encode(text or "", add_special_tokens=False).ids + [end] for doc, text in texts.items()}


def test_web_archives(spark, folder):
    pages = column_pairs(folder, "pages", "page_id", "html")
    found = made_up.table_of(web_archives.archive_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert found == brute_force.page_digests(pages)


def test_token_files(spark, folder):
    start, expected = 0, {}
    for doc, ids in sorted(token_ids(folder, "byte_bpe_50k.json", 0).items()):
        expected[doc] = (start, len(ids), brute_force.ids_crc32(ids))
        start += len(ids)
    assert made_up.table_of(token_files.document_token_checksums(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_packing(spark, folder):
    expected, windows, seen = token_ids(folder, "word_bpe_49k.json", 2), defaultdict(list), defaultdict(int)
    for piece in packing.pack_document_table(spark, folder).orderBy("doc_id", "start").collect():
        ids = expected[piece.doc_id]
        assert piece.start == seen[piece.doc_id] and piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == brute_force.ids_crc32(ids[piece.start:piece.start + piece.length])
        seen[piece.doc_id] += piece.length
        windows[piece.sequence_id].append((piece.offset, piece.length))
    assert seen == {doc: len(ids) for doc, ids in expected.items()}
    for places in windows.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_benchmark_overlap(spark, folder):
    expected = brute_force.benchmark_overlap(column_pairs(folder, "documents", "doc_id", "text"), column_pairs(folder, "benchmark", "item_id", "text"))
    found = made_up.table_of(decontamination.benchmark_overlap(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == {doc: (words, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0) for doc, (words, hit, items) in expected.items()}


def test_quality_counts(spark, folder):
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    found = made_up.table_of(quality.rate_document_quality(spark, folder), "doc_id", *names)
    texts = column_pairs(folder, "documents", "doc_id", "text")
    assert found.keys() == texts.keys()
    for doc, (*counts, failed, kept) in found.items():
        assert tuple(counts) == brute_force.text_counts(texts[doc])
        assert failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (failed and kept)


def test_near_duplicates(spark, folder):
    found = made_up.table_of(near_duplicates.near_duplicate_documents(spark, folder), "doc_id", "n_shingles", "component_id")
    assert found == brute_force.near_duplicates(column_pairs(folder, "documents", "doc_id", "text"), 3, 85)


def test_license_phrases(spark, folder):
    found = made_up.table_of(licenses.scan_document_licenses(spark, folder), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    expected = {}
    for doc, text in column_pairs(folder, "documents", "doc_id", "text").items():
        n, places, labels = brute_force.phrase_places(text, licenses.BASE_PHRASES)
        expected[doc] = (n, len(places), places[0] if places else None, places[-1] if places else None, labels)
    assert found == expected


def test_boilerplate(spark, folder):
    """Each widespread line stays in one place; every other line stays where it is."""
    table = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "source", "text"]).to_pylist()
    common = brute_force.widespread_lines([(row["source"], row["text"]) for row in table], 10, 20)
    found = made_up.table_of(boilerplate.documents_without_boilerplate(spark, folder), "doc_id", "n_removed", "text")
    left = defaultdict(int)
    for row in table:
        lines = (row["text"] or "").split("\n")
        removed, text = found[row["doc_id"]]
        kept = (text or "").split("\n")
        for line in kept:
            left[line.strip(" ")] += line.strip(" ") in common
        assert [line for line in kept if line.strip(" ") not in common] == [line for line in lines if line.strip(" ") not in common] or not any(kept)
        assert removed == sum(line.strip(" ") in common for line in lines) - sum(line.strip(" ") in common for line in kept)
    assert {line: n for line, n in left.items() if n} == dict.fromkeys(common, 1)
