"""Recommendations, related queries and spelling corrections against plain Python.  All names are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from linetally.operators import overlap
from linetally.operators.overlap import groups_with_all, shared_groups
from linetally.plans import spelling
from linetally.plans.affinity import also_bought_of, related_queries_of
from linetally.plans.spelling import corrections_of, misspelled_queries
from linetally.plans.suggestions import matching_files_of
from linetally.sources.lines import LINE_SCHEMA

ARRIVED = dt.datetime(2026, 11, 2)


def line_table(spark, lines):
    return spark.createDataFrame([("a", i, ARRIVED, line) for i, line in enumerate(lines)], LINE_SCHEMA)


def together(members):
    groups, counts = defaultdict(set), Counter()
    for group, item in members:
        groups[group].add(item)
    for items in groups.values():
        for a, b in combinations(sorted(items), 2):
            counts[a, b] += 1
            counts[b, a] += 1
    return dict(counts)


@pytest.mark.parametrize("block_items, limit", [(1000, 1_000_000), (7, 1_000_000), (7, 0)])
def test_pairs_of_a_very_large_group(spark, monkeypatch, block_items, limit):
    monkeypatch.setattr(overlap, "BROADCAST_GROUPS_LIMIT", limit)
    rng = random.Random(block_items)
    members = [("busy", f"p{i}") for i in range(90)] + [(f"g{rng.randrange(30)}", f"p{rng.randrange(60)}") for _ in range(200)]
    members += members[:20]
    table = spark.createDataFrame(members + [(None, "p1"), ("busy", None)], "g string, i string")
    found = shared_groups(table, "g", "i", block_items).collect()
    assert len(found) == len({(row.item, row.other) for row in found})
    assert {(row.item, row.other): row.shared for row in found} == together(members)


def test_also_bought(spark):
    lines = ["1,u1,10,p1", "2,u1,10,p2", "3,u1,-5,p2,x", "4,U1,10,p3", "5,u2,10,p1", "6,u2,10,p2", "7,u2,10,p3", "8,,10,p4", "9,u2,10,,", "10,u2,x,p5", "order,user,payment,product", None, ""]
    found = sorted(map(tuple, also_bought_of(line_table(spark, lines), k=1).collect()))
    assert found == [("p1", "p2", 2, 1), ("p2", "p1", 2, 1), ("p3", "p1", 1, 1)]


def test_related_queries(spark):
    clicks = {"a": "uvw", "b": "uvw", "c": "u", "A": "x", "": "x"}
    lines = [f"10:00:00\tu1\t[{query}]\t1 1\t{url}" for query, urls in clicks.items() for url in urls] + ["10:00:00\tu1\t[a]\t1 1", None, "x"]
    found = {(row.query, row.position): (row.related_query, row.shared_urls, row.similarity) for row in related_queries_of(line_table(spark, lines)).collect()}
    assert found == {("a", 1): ("b", 3, 1.0), ("a", 2): ("c", 1, 1 / 3), ("b", 1): ("a", 3, 1.0), ("b", 2): ("c", 1, 1 / 3),
                     ("c", 1): ("a", 1, 1 / 3), ("c", 2): ("b", 1, 1 / 3), ("A", 1): ("", 1, 1.0), ("", 1): ("A", 1, 1.0)}


def one_error(a: str, b: str) -> bool:
    """Exactly one character inserted, deleted or replaced, or two neighbours swapped."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(wrong) == 1 or len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]]


def test_corrections(spark):
    rng = random.Random(8)
    texts = {"".join(rng.choice("ab 漢é") for _ in range(rng.randrange(6))) for _ in range(400)} | {"x" * 2000, "x" * 1999, "x" * 1000 + "y" + "x" * 999}
    counts = {text: rng.choice([1, 1, 2, 3, 10, 20, 31]) for text in sorted(texts)}
    counts["x" * 2000] = 40
    expected = {}
    for text, n in counts.items():
        better = [(-m, other.encode()) for other, m in counts.items() if text and other and m >= 10 * n and one_error(text, other)]
        if better:
            m, other = min(better)
            expected[text] = (n, other.decode(), -m)
    found = corrections_of(spark.createDataFrame(list(counts.items()), "query string, cnt long")).collect()
    assert {row.query: tuple(row)[1:] for row in found} == expected
    assert len(found) == len(expected) > 50


def test_only_queries_near_a_frequent_one_in_length_are_shortened(spark, monkeypatch):
    indexed, shortened = {}, spelling._shortened

    def noted(counts, name):
        indexed[name] = {row.query for row in counts.collect()}
        return shortened(counts, name)

    monkeypatch.setattr(spelling, "_shortened", noted)
    counts = {"shoe": 30, "sho": 3, "shoes": 2, "shoo": 4, "x" * 900: 1, "漢漢漢漢漢": 1, "é" * 6: 1, "": 5}
    found = corrections_of(spark.createDataFrame(list(counts.items()), "query string, cnt long")).collect()
    assert sorted(map(tuple, found)) == [("sho", 3, "shoe", 30), ("shoes", 2, "shoe", 30)]
    assert indexed == {"w": {"sho", "shoes", "漢漢漢漢漢"}, "r": {"shoe"}}


def test_queries_are_counted_once_when_files_came_twice(spark, scratch):
    """The log is read for lines that came once and for those that came twice, not again for each use of the counts."""
    lines = [("a", i, "red shoe") for i in range(12)] + [("b", 1, "red shoo"), ("b", 1, "red shoo"), ("b", 2, "red sho")]
    rows = [(name, i, ARRIVED, f"10:00:00\tu1\t[{query}]\t1 1\tw") for name, i, query in lines] + [("b", 3, ARRIVED, None)] * 2
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/search_log.parquet")
    found = misspelled_queries(spark, scratch)
    assert sorted(map(tuple, found.collect())) == [("red sho", 1, "red shoe", 12), ("red shoo", 1, "red shoe", 12)]
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan") == 2


@pytest.mark.parametrize("compared_items, limit", [(2_000_000, 1_000_000), (9, 0)])
def test_groups_that_hold_whole_sets(spark, monkeypatch, compared_items, limit):
    monkeypatch.setattr(overlap, "BROADCAST_ITEMS_LIMIT", limit)
    monkeypatch.setattr(overlap, "COMPARED_ITEMS", compared_items)
    rng = random.Random(5)
    members = [(f"g{rng.randrange(25)}", f"p{min(rng.randrange(12), rng.randrange(12))}") for _ in range(160)]
    sets = [(i, [f"p{j}" for j in rng.sample(range(14), rng.randrange(1, 5))]) for i in range(40)]
    groups = defaultdict(set)
    for group, item in members:
        groups[group].add(item)
    expected = {i: n for i, items in sets if (n := sum(held >= set(items) for held in groups.values()))}
    rows = groups_with_all(spark.createDataFrame(members, "g string, p string"), "g", "p", spark.createDataFrame(sets, "set long, items array<string>"), compared_items)
    assert expected and {row["set"]: row["groups"] for row in rows.collect()} == expected


def test_files_that_answer_a_query_are_counted_where_they_lie(spark):
    prose = spark.createDataFrame([("a", 1, ARRIVED, "red shoe"), ("a", 2, ARRIVED, "Blue"), ("b", 1, ARRIVED, "red red hat"), ("c", 1, ARRIVED, None)], LINE_SCHEMA)
    counts = spark.createDataFrame([("red", 3), ("Shoe red", 1), ("red SHOE red", 2), ("blue hat", 1), ("green", 1), (" ", 9)], "query string, cnt long")
    found = matching_files_of(counts, prose)
    assert {tuple(row) for row in found.collect()} == {("red", 3, 2), ("Shoe red", 1, 1), ("red SHOE red", 2, 1), ("blue hat", 1, 0), ("green", 1, 0)}
    # No row for each query and file is moved to be joined.
    assert not re.search(r"Join \[[^\]]*file_name", found._jdf.queryExecution().executedPlan().toString())
    assert matching_files_of(counts, prose.limit(0)).where("files = 0").count() == 5
    assert matching_files_of(counts.limit(0), prose).count() == 0
