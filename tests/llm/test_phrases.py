"""Mined phrases equal a count of all phrases in plain Python.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import brute_force
import made_up
from linetally.llm import phrases
from linetally.llm.phrases import collocations, frequent_phrases


def counted(docs):
    """lang: Counter of word tuples of one to four words."""
    found = {}
    for lang, text in docs:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(brute_force._LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(words[i:i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    return found


def best(counts, min_count, top):
    candidates = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= min_count}
    inside = {}
    for longer, a in candidates.items():
        for size in range(2, len(longer)):
            for i in range(len(longer) - size + 1):
                part = longer[i:i + size]
                inside[part] = max(a, inside.get(part, 0))
    rows = []
    for phrase, a in candidates.items():
        if 100 * inside.get(phrase, -1) >= 80 * a:
            continue
        cuts = [(2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        rows.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
    n = sum(times for phrase, times in counts.items() if len(phrase) == 1)
    return [(rank, phrase.decode(), -a, l, r, n, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)]


def documents(seed, n=400):
    rng = random.Random(seed)
    often = made_up.VOCABULARY[:12]
    stock = [made_up.sentence(rng, rng.randrange(2, 7)) for _ in range(25)]
    docs = []
    for _ in range(n):
        pieces = [rng.choice(stock) if rng.random() < .4 else " ".join(rng.choice(often) for _ in range(rng.randrange(9))) for _ in range(6)]
        docs.append((rng.choice(["en", "de", None, "und"]), rng.choice([". ", ",", "  ", "\t", "\n", " É "]).join(pieces).replace("ba", "BA")))
    return docs + [("en", text) for text in made_up.ODD_TEXTS] + [("odd", None), (None, "long " * 50_000)]


def table(spark, docs):
    rows = [(i if i % 7 else None, text, lang, "x") for i, (lang, text) in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, code string").repartition(3)


@pytest.mark.parametrize("min_count", [3, 30])
def test_counts_and_ranking(spark, min_count):
    docs = documents(min_count)
    expected = counted(docs)
    found = {(row.lang, row.phrase): row.n for row in frequent_phrases(table(spark, docs), min_count).where("size > 0").collect()}
    assert found == {(lang, " ".join(phrase)): n for lang, counts in expected.items() for phrase, n in counts.items() if n >= min_count}
    ranked = {}
    for row in collocations(table(spark, docs), min_count, top=15).orderBy("lang", "rank").collect():
        ranked.setdefault(row.lang, []).append(tuple(row)[1:])
    assert ranked == {lang: rows for lang, counts in expected.items() if (rows := best(counts, min_count, 15))}


def test_phrases_that_the_sample_misses(spark, monkeypatch):
    """With next to no sample and a table that takes many phrases for proposed ones, later passes find the rest."""
    monkeypatch.setattr(phrases, "SAMPLE", 100_000)
    docs = documents(9, 150)
    expected = {(lang, " ".join(phrase)): n for lang, counts in counted(docs).items() for phrase, n in counts.items() if n >= 5}
    assert {(row.lang, row.phrase): row.n for row in frequent_phrases(table(spark, docs), 5).where("size > 0").collect()} == expected


def test_no_documents(spark):
    assert collocations(table(spark, []).limit(0)).count() == 0
