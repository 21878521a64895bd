"""Missing and repeated ids, a very long text and awkward column names.  All texts are made up."""

from __future__ import annotations

import random

import pytest

import made_up
from linetally.llm import boilerplate, decontamination, licenses, near_duplicates, packing, web_archives
from linetally.llm.encoding import tokenizer_file

PASSAGE = made_up.sentence(random.Random(1), 12)
LONG = made_up.sentence(random.Random(2), 300_000)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, "a b c", "x"), (None, PASSAGE, "y"), (1, f"{PASSAGE} own", "x"), (1, "other text", "y"), (2, None, None), (3, "", "x"),
            (4, f"{LONG} {PASSAGE} under the mit license", "x"), (5, f"{LONG} end", "y"), (6, "kept as it is", "x"), (6, "kept as it is", "x")]
    rows = [(*row, "odd", i, i) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, `a.b` string, n_removed long, n_lines long").repartition(3)


def test_kept_lines_keep_all_columns(spark, docs):
    footer = "A line that stands on very many sites"
    more = spark.createDataFrame([(20 + i, f"{footer}\nown {i}", f"s{i}", "odd", i, i) for i in range(12)], docs.schema)
    kept = boilerplate.keep_own_lines(docs.union(more))
    assert kept.columns == docs.columns and kept.count() == docs.count() + 12
    assert {(row["a.b"], row.n_removed, row.text) for row in kept.where("doc_id = 25").collect()} == {("odd", 5, "own 5")}


def test_contaminated_rows_go_whatever_their_id(spark, docs):
    items = spark.createDataFrame([("i", PASSAGE), (None, None)], "item_id string, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(row.n_lines for row in kept.select("n_lines").collect()) == [0, 3, 4, 5, 7, 8, 9]


def test_near_copies_of_very_long_texts(docs):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    # Of near copies the row with an id stays, of rows that are alike one.
    left = sorted(row.n_lines for row in kept.select("n_lines").collect())
    assert left[:-1] == [0, 2, 3, 4, 5, 6] and left[-1] in (8, 9)


def test_every_row_is_packed(docs):
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert pieces.where("start = 0").count() == docs.count()
    assert pieces.where("doc_id is null and start = 0").count() == 2 and pieces.where("doc_id = 4").count() > 70


def test_license_at_the_end_of_a_very_long_text(docs):
    found = licenses.find_licenses(docs.where("doc_id in (4, 5)"))
    assert {row.doc_id: (row.n_words > 300_000, row.labels) for row in found.collect()} == {4: (True, "mit"), 5: (True, "")}


def test_repeated_pages_have_a_record_each(spark, scratch):
    rows = [(1, None, "same"), (1, None, "same"), (1, "http://example.org", LONG), (None, None, "lost"), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = web_archives.write_archives(web_archives.page_records(pages), f"{scratch}/odd")
    found = web_archives.read_archives(archives).collect()
    assert sorted((row.record_id, len(row.payload)) for row in found) == [("urn:page:1", 4), ("urn:page:1", 4), ("urn:page:1", len(LONG.encode())), ("urn:page:2", 0)]
