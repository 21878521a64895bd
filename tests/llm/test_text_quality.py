"""Counts equal a plain count; boosted trees learn, and keep the directions they are given."""

from __future__ import annotations

import random

import numpy as np

import brute_force
import made_up
from linetally.llm.quality import COUNTS, FEATURES, fit_quality, score_quality
from linetally.llm.trees import Trees, fit_trees


def test_counts(spark):
    rng = random.Random(2)
    texts = dict(enumerate(made_up.ODD_TEXTS))
    texts |= {50: made_up.text(rng, 60), 51: "\n".join([made_up.text(rng, 12)] * 9), 52: "a b c a b c a b c d", 53: "# <b> $5 | 5% & *\n\n#", 54: made_up.text(rng, 400_000)}
    constant = Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 1.0)
    found = made_up.table_of(score_quality(made_up.documents(spark, texts), constant), "doc_id", *COUNTS, "base_failed", "kept")
    for doc, value in texts.items():
        counts = brute_force.text_counts(value)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert found[doc] == (*counts, failed, not failed)


def test_trees_on_held_out_rows():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(4000) < 0.05)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_monotone_features_never_turn():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    y = (np.sin(2 * x[:, 0]) + x[:, 1] + rng.normal(size=3000) > 0).astype(float)
    model = fit_trees(x, y, {0: 1, 1: -1})
    rows = np.repeat(rng.normal(size=(50, 3)), 80, 0)
    for feature, sign in ((0, 1), (1, -1)):
        walk = rows.copy()
        walk[:, feature] = np.tile(np.linspace(-3, 3, 80), 50)
        assert (sign * np.diff(model.score(walk).reshape(50, 80), axis=1) >= -1e-12).all()


def test_trees_without_rows():
    assert fit_trees(np.zeros((0, 2)), np.zeros(0)).score(np.zeros((3, 2))).tolist() == [0.5] * 3


def test_model_separates_shouting_from_prose(spark):
    rng = random.Random(5)
    texts = {i: made_up.text(rng, 80) if i % 2 else "! ".join(made_up.text(rng, 80).upper().split()) for i in range(400)}
    labels = spark.createDataFrame([(i, i % 2 if i % 9 else None) for i in range(200)], "doc_id long, quality int")
    docs = made_up.documents(spark, texts)
    found = made_up.table_of(score_quality(docs, fit_quality(docs, labels)), "doc_id", "kept")
    assert np.mean([found[i][0] == bool(i % 2) for i in range(200, 400)]) > 0.95


def test_no_labels_and_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = made_up.documents(spark, {})
    assert score_quality(docs, fit_quality(docs, labels)).count() == 0
    assert len(FEATURES) == len(set(FEATURES))
