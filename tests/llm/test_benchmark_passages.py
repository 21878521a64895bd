"""Benchmark passages found in documents equal those of comparing every position."""

from __future__ import annotations

import random

import brute_force
import made_up
from linetally.llm.decontamination import benchmark_hits, drop_contaminated


def hits(df):
    return {doc: (words, hit, list(items)) for doc, (words, hit, items) in made_up.table_of(df, "doc_id", "n_words", "n_hit", "item_ids").items()}


def items_table(spark, items):
    return spark.createDataFrame(list(items.items()), "item_id long, text string")


def test_passages_at_every_place(spark):
    rng = random.Random(4)
    items = {i: made_up.text(rng, n) for i, n in enumerate((30, 11, 10, 9, 3, 1))}
    items |= {10: items[0], 11: None, 12: "", 13: "?!", 14: "tra la la la la la la la la la la la la"}
    texts = dict(enumerate(made_up.ODD_TEXTS))
    words = items[0].split()
    for passage in (words, words[:10], words[-10:], words[:9], words[5:18] + ["gap"] + words[12:25], items[1].split(), items[3].split(), items[4].split(),
                    ["la"] * 25, ["tra"] + ["la"] * 25):
        for before, after in ((0, 0), (40, 0), (3, 60)):
            texts[len(texts)] = " ".join([*made_up.text(rng, before).split(), *passage, *made_up.text(rng, after).split()])
    found = benchmark_hits(made_up.documents(spark, texts), items_table(spark, items))
    assert hits(found) == brute_force.benchmark_overlap(texts, items)


def test_case_and_punctuation_are_ignored(spark):
    items = {1: "The quick, brown fox jumps over the lazy dog - twice today"}
    texts = {1: "so THE QUICK brown fox (jumps) over the lazy dog twice; today", 2: "The quick brown fox"}
    assert hits(benchmark_hits(made_up.documents(spark, texts), items_table(spark, items))) == {1: (12, 11, ["1"]), 2: (4, 0, [])}


def test_empty_tables(spark):
    texts = {1: "a b c", 2: None}
    assert hits(benchmark_hits(made_up.documents(spark, texts), items_table(spark, {}))) == {1: (3, 0, []), 2: (0, 0, [])}
    assert benchmark_hits(made_up.documents(spark, {}), items_table(spark, {1: "a b"})).count() == 0


def test_contaminated_documents_go(spark):
    rng = random.Random(9)
    items = {1: made_up.text(rng, 20)}
    docs = made_up.documents(spark, {1: made_up.text(rng, 30), 2: "x " + items[1], 3: None})
    kept = drop_contaminated(docs, items_table(spark, items))
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]
    assert kept.columns == docs.columns
