"""Sentence scores learnt from document labels.  The "offending" words are made up."""

from __future__ import annotations

import random

import numpy as np

import made_up
from linetally.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

OFFENDING = ["grubnok", "vexxil", "smorfat"]


def corpus(n: int):
    """Every third document holds one sentence with an offending word."""
    rng = random.Random(11)
    texts, where = {}, {}
    for i in range(n):
        sentences = [made_up.sentence(rng, 8) for _ in range(rng.randrange(1, 12))]
        if i % 3 == 0:
            at = rng.randrange(len(sentences))
            sentences[at] += f" {rng.choice(OFFENDING)} {made_up.sentence(rng, 2)}"
            where[i] = sentences[at]
        texts[i] = ". ".join(sentences) + "."
    return texts, where


def test_held_out_documents_and_their_sentences(spark):
    texts, where = corpus(1500)
    docs = made_up.documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0) if i % 7 else None) for i in texts], "doc_id long, toxic int")
    found = made_up.table_of(score_toxicity(docs, fit_toxicity(docs, labels)), "doc_id", "held_out", "score", "predicted", "sentences")
    held = [i for i in texts if found[i][0]]
    assert 300 < len(held) < 450
    assert np.mean([found[i][2] == (i % 3 == 0) for i in held]) > 0.97
    caught = [i for i in held if i % 3 == 0 and found[i][2]]
    assert np.mean([found[i][3] == [where[i]] for i in caught]) > 0.9


def test_odd_texts_have_scores(spark):
    texts, _ = corpus(300)
    docs = made_up.documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in texts], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    odd = dict(enumerate([*made_up.ODD_TEXTS, made_up.text(random.Random(1), 300_000)]))
    found = made_up.table_of(score_toxicity(made_up.documents(spark, odd), model), "doc_id", "score")
    assert len(found) == len(odd) and all(0 <= score <= 1 for score, in found.values())
    assert found[0] == found[1] == found[2]
    assert score_toxicity(made_up.documents(spark, {}), model).count() == 0


def test_without_labels_nothing_goes(spark):
    docs = made_up.documents(spark, {1: "grubnok", 2: None})
    kept = drop_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert kept.count() == 2 and kept.columns == docs.columns
