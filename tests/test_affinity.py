"""Characteristic words and collocations on hand-made files with hand-derived results."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest

from linetally.plans.affinity import collocations_of, keywords_of
from linetally.sources.lines import LINE_SCHEMA

ARRIVED = dt.datetime(2026, 11, 2)


def files(spark, texts):
    return spark.createDataFrame([(name, 1, ARRIVED, text) for name, text in texts.items()], LINE_SCHEMA)


def test_weights_and_words_of_all_files(spark):
    lines = files(spark, {"a": "the Cat cat dog", "b": "THE dog", "c": "the", "d": None, "e": " \t"})
    found = {(row.file_name, row.word): (row.cnt, row.n_files, round(row.weight, 9)) for row in keywords_of(lines).collect()}
    assert found == {("a", "CAT"): (2, 1, round(2 * math.log(3), 9)), ("a", "DOG"): (1, 2, round(math.log(1.5), 9)), ("b", "DOG"): (1, 2, round(math.log(1.5), 9))}


def test_exact_ties_at_the_cut_stay(spark):
    """Of 16 files, one occurrence of a word in a quarter of them weighs as much as two in half of them."""
    texts = {f"f{i:02d}": " ".join(["x"] * (i < 4) + ["y", "y"] * (i < 8) + ["z"] * (i < 12)) or "q" for i in range(16)}
    found = {row.word for row in keywords_of(files(spark, texts), k=1).where("file_name = 'f00'").collect()}
    assert found == {"X", "Y"}


def test_no_files(spark):
    assert keywords_of(spark.createDataFrame([], LINE_SCHEMA)).count() == 0


def test_collocations_of_odd_lines(spark):
    """Counts and scores by plain Python; the lines are made up, some null, blank, of one word or there twice."""
    rng = random.Random(4)
    texts = [None, "", "  \t ", "alone", "Straße  strasse", "a a a"] + [" ".join(rng.choices("abcdefgh", k=rng.randrange(6))) + " new york" * rng.randrange(2) for _ in range(200)]
    texts += texts[-20:]
    pairs = Counter(pair for text in texts if text for words in [[w for w in (p.strip().upper() for p in text.split(" ")) if w]] for pair in zip(words, words[1:]))
    first, second, n = Counter(), Counter(), sum(pairs.values())
    for (a, b), k in pairs.items():
        first[a] += k
        second[b] += k

    def score(a, b):
        k, r, c = pairs[a, b], first[a], second[b]
        cells = ((k, r, c), (r - k, r, n - c), (c - k, n - r, c), (n - r - c + k, n - r, n - c))
        return 2 * sum(o * math.log(o * n / (x * y)) for o, x, y in cells if o)

    want = {(a, b): (k, pytest.approx(score(a, b))) for (a, b), k in pairs.items() if k * n > first[a] * second[b] and score(a, b) >= 2}
    found = collocations_of(spark.createDataFrame([(text,) for text in texts], "line string"), min_score=2).collect()
    assert ("NEW", "YORK") in want and len(found) == len(want)
    assert {(row.word, row.next_word): (row.cnt, row.score) for row in found} == want
    assert collocations_of(spark.createDataFrame([("alone",), (None,)], "line string")).count() == 0


def test_collocations_shuffle_the_pairs_once_for_each_use(spark, scratch):
    """To be counted, and to look up the first and the second word; the words themselves are counted once."""
    spark.createDataFrame([("the cat sat on the mat",)], "line string").write.parquet(f"{scratch}/lines")
    found = collocations_of(spark.read.parquet(f"{scratch}/lines"), min_score=0)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"(?<!Reused)Exchange hashpartitioning\(word#\d+L?, next_word#", plan)) == 1
    assert plan.count("FileScan") == 2
