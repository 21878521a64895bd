"""Scores of a small backoff model equal plain Python arithmetic.  All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force
import made_up
from linetally.llm import language_model
from linetally.llm.language_model import RELIABLE, discounts, score_texts
from linetally.llm.tables import write_once


class PlainModel:
    """Katz's formula over dictionaries; None stands for the start of a text, END for its end."""

    END = "\n"

    def __init__(self, texts):
        self.texts = [self.tokens(text) for text in texts]
        self.words = Counter(token for tokens in self.texts for token in tokens)
        self.pairs = Counter(pair for tokens in self.texts for pair in zip([None, *tokens], tokens))
        self.n = sum(self.words.values())
        self.lost = [discounts([0, *(list(counts.values()).count(r) for r in range(1, RELIABLE + 2))]) for counts in (self.words, self.pairs)]
        self.after = defaultdict(dict)
        for (before, word), times in self.pairs.items():
            self.after[before][word] = times

    @classmethod
    def tokens(cls, text):
        return [*brute_force.visible_words((text or "").translate(brute_force._LOWER)), cls.END]

    def kept(self, order, times):
        return times - self.lost[order][min(times, RELIABLE)]

    def alone(self, word):
        if word in self.words:
            return self.kept(0, self.words[word]) / self.n
        return 1 - sum(self.kept(0, times) for times in self.words.values()) / self.n

    def probability(self, before, word):
        after = self.after.get(before)
        if not after:
            return self.alone(word)
        total = sum(after.values())
        if word in after:
            return self.kept(1, after[word]) / total
        left = 1 - sum(self.kept(1, times) for times in after.values()) / total
        return left / (1 - sum(map(self.alone, after))) * self.alone(word)

    def row(self, text):
        tokens = self.tokens(text)
        base = sum(math.log10((self.words[token] + 1) / (self.n + len(self.words) + 1)) for token in tokens)
        score = sum(math.log10(self.probability(*pair)) for pair in zip([None, *tokens], tokens))
        return len(tokens), sum(token in self.words for token in tokens), self.n, pytest.approx(base), pytest.approx(score)


def scored(spark, texts, training):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {made_up.EXTRA.split(', ')[0]}").repartition(3)
    found = score_texts(docs, F.col("doc_id") < training).collect()
    assert len(found) == len(texts)
    return {row.doc_id: (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) for row in found}


@pytest.mark.parametrize("hot_word", [2, language_model.HOT_WORD])
def test_scores_equal_plain_arithmetic(spark, monkeypatch, hot_word):
    monkeypatch.setattr(language_model, "HOT_WORD", hot_word)
    rng = random.Random(4)
    often = made_up.VOCABULARY[:9]
    texts = [" ".join(rng.choice(often if rng.random() < .6 else made_up.VOCABULARY) for _ in range(rng.randrange(40))) for _ in range(120)]
    texts += [texts[0]] * 5 + made_up.ODD_TEXTS
    unseen = ["never seen words", texts[3] + " never", None, ""] + [made_up.sentence(rng, 30) for _ in range(20)]
    model = PlainModel(texts)
    assert scored(spark, texts + unseen, len(texts)) == {i: model.row(text) for i, text in enumerate(texts + unseen)}


def test_probabilities_after_any_word_add_up_to_one():
    rng = random.Random(5)
    model = PlainModel([made_up.sentence(rng, rng.randrange(30)) for _ in range(60)] + ["same same same"] * 50)
    for before in [None, "same", "never", *made_up.VOCABULARY[:5]]:
        assert sum(model.probability(before, word) for word in [*model.words, "never"]) == pytest.approx(1)


def test_uneven_counts_lose_a_fixed_share():
    assert list(discounts([0, 0, 0, 0, 0, 0, 0])) == [0] + [0.5] * RELIABLE
    assert list(discounts([0, 6, 2, 0, 0, 0, 0])) == [0] + [0.6] * RELIABLE


def test_very_long_text_and_small_batches(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 5000)
    rng = random.Random(6)
    texts = [made_up.sentence(rng, 300_000), made_up.sentence(rng, 10), None]
    model = PlainModel(texts)
    assert scored(spark, texts, 3) == {i: model.row(text) for i, text in enumerate(texts)}


def test_nothing_to_learn_and_missing_or_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    rows = score_texts(docs, F.col("doc_id") > 1).collect()
    assert sorted((row.n_tokens, row.train_tokens, row.base_score, row.score) for row in rows) == [(1, 0, 0, 0), (3, 0, 0, 0), (3, 0, 0, 0)]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rows_of_megabytes_are_stored_apart(spark, monkeypatch):
    """Readers decode the rows of one Parquet row group together."""
    stored = {}

    def keep(df, purpose, **limits):
        stored[purpose] = write_once(df, purpose, **limits)
        return stored[purpose]

    monkeypatch.setattr(language_model, "write_once", keep)
    scored(spark, ["a b c", "b c", "c a", "a", "b", "c"], 6)
    for purpose in ("token-batches", "gram-counts"):
        files = [pq.ParquetFile(urlparse(file).path).metadata for file in stored[purpose].inputFiles()]
        assert sum(file.num_rows for file in files) > 1
        assert all(file.row_group(i).num_rows == 1 for file in files for i in range(file.num_row_groups))
