"""Near-duplicate classes equal those of comparing every two documents."""

from __future__ import annotations

import random

import pytest

import brute_force
import made_up
from linetally.llm import near_duplicates as nd
from linetally.llm.components import connected_components


def classes(df):
    return made_up.table_of(df, "doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize("shingle, percent", [(3, 85), (5, 80)])
def test_groups_of_every_size(spark, shingle, percent):
    rng = random.Random(3)
    texts = dict(enumerate(made_up.ODD_TEXTS * 2))
    for size in (1, 2, 3, 10, 70):  # the last is larger than a region that is compared in full at once
        original = made_up.text(rng, 150)
        for _ in range(size):
            texts[len(texts)] = made_up.with_changes(rng, original, rng.randrange(5))
    found = nd.near_duplicates(made_up.documents(spark, texts), shingle, percent)
    assert classes(found) == brute_force.near_duplicates(texts, shingle, percent)


def test_pairs_inside_a_crowded_region(spark):
    """Documents that share most of a template, where each has one closer partner."""
    rng = random.Random(8)
    template, texts = made_up.text(rng, 200), {}
    for _ in range(60):
        own = template + " " + made_up.text(rng, 45)
        texts[len(texts)] = own
        texts[len(texts)] = made_up.with_changes(rng, own, 1)
    found = nd.near_duplicates(made_up.documents(spark, texts), 3, 85)
    assert classes(found) == brute_force.near_duplicates(texts, 3, 85)


def test_pairs_across_the_blocks_of_a_region(spark, monkeypatch):
    """A region of many blocks, where each document has one partner at about the least overlap."""
    monkeypatch.setattr(nd, "REGION_BLOCK", 32)
    rng = random.Random(8)
    template, texts = made_up.text(rng, 200), {}
    for _ in range(300):
        own = template + " " + made_up.text(rng, 45)
        texts[len(texts)] = own
        texts[len(texts)] = made_up.with_changes(rng, own, 6)
    found = nd.near_duplicates(made_up.documents(spark, texts), 3, 85)
    assert classes(found) == brute_force.near_duplicates(texts, 3, 85)


def test_rare_shingles_meet_every_near_copy(spark):
    """Own parts of every size beside a shared template, some of them too small to tell documents apart."""
    rng = random.Random(5)
    template, texts = made_up.text(rng, 150), {}
    for i in range(180):
        texts[i] = made_up.with_changes(rng, template, i % 4) + " " + made_up.text(rng, i % 45)
    docs = made_up.documents(spark, texts)
    pairs = nd.rare_shingle_pairs(docs, docs.selectExpr("doc_id", "doc_id as component"), 5, 80)
    sets = {i: nd.shingle_set(text, 5) for i, text in texts.items()}
    near = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert near and near <= {tuple(pair) for pair in pairs.collect()}


def test_candidates_grow_with_the_documents_of_a_template(spark):
    """Documents that share a template, a little less than near copies do: few pairs are worth a look, however many there are."""
    rng = random.Random(6)
    template, found = made_up.text(rng, 200), {}
    for n in (200, 800):
        texts = {i: template + " " + made_up.text(rng, 20) for i in range(n)}
        docs = made_up.documents(spark, texts)
        sets = [nd.shingle_set(text, 3) for text in texts.values()]
        assert 0.80 < len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
        heads = nd.shingle_signatures(docs, 3).select("doc_id", "signature")
        near = nd.forest_candidates(heads, 0.85)
        crowded = near.where("a = b").selectExpr("a as doc_id", "a as component")
        found[n] = near.count() + nd.rare_shingle_pairs(docs, crowded, 3, 85).count()
        assert crowded.count() == n
    assert found[800] < 6 * found[200]


def test_only_the_smallest_of_a_class_is_kept(spark):
    rng = random.Random(1)
    original = made_up.text(rng, 80)
    texts = {7: original, 3: original.replace("b", "B"), 9: made_up.text(rng, 80), 12: None, 13: None}
    kept = nd.keep_one_of_each(made_up.documents(spark, texts))
    assert sorted(row.doc_id for row in kept.collect()) == [3, 9, 12, 13]
    assert kept.columns == made_up.documents(spark, texts).columns


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "A b c d")], "doc_id long, text string")
    assert classes(nd.near_duplicates(docs, 3, 85)) == {1: (2, 1), 2: (2, 1)}


def test_empty_table(spark):
    assert nd.near_duplicates(made_up.documents(spark, {})).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 230)] + [(3, 3)]
    found = made_up.table_of(connected_components(spark.createDataFrame(links, "a long, b long")), "node", "component")
    assert found == {**{i: (100,) for i in range(100, 141)}, 5: (5,), **{i: (5,) for i in range(200, 230)}}
