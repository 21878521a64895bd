"""Estimating queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect
from collections import Counter
from fractions import Fraction

import pytest

from conftest import tables
from linetally.plans import access, payments, prose, search

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimates_within_two_percent(spark, scale):
    exact_words = prose.vocabulary_size(spark, tables(scale)).first().n_words
    est_words = prose.approx_vocabulary_size(spark, tables(scale)).first().n_words_est
    assert abs(est_words - exact_words) <= 0.02 * exact_words
    exact_ips = access.distinct_ip_count(spark, tables(scale)).first().n_ips
    est_ips = access.approx_distinct_ips(spark, tables(scale)).first().n_ips_est
    assert abs(est_ips - exact_ips) <= 0.02 * exact_ips


def check_heavy_hitters(rows, exact: dict, phi: float, eps: float):
    n = sum(exact.values())
    got = {key: est for key, est in rows}
    for key, cnt in exact.items():
        if cnt >= phi * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= (phi - eps) * n
        assert exact[key] - eps * n <= est <= exact[key]


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, scale):
    ips = {r.ip: r.cnt for r in access.ip_count(spark, tables(scale)).collect()}
    rows = [(r.ip, r.cnt_est) for r in access.approx_busiest_ips(spark, tables(scale)).collect()]
    check_heavy_hitters(rows, ips, 0.01, 0.001)
    queries = {r.query: r.cnt for r in search.query_count(spark, tables(scale)).collect()}
    rows = [(r.query, r.cnt_est) for r in search.approx_top_queries(spark, tables(scale)).collect()]
    check_heavy_hitters(rows, queries, 0.001, 0.0001)


@pytest.mark.parametrize("scale", SCALES)
def test_payment_quantiles(spark, scale):
    values = sorted(r.payment for r in payments.extract_payments(spark, tables(scale)).collect())
    n = len(values)
    exact = {r.q: r.payment for r in payments.exact_payment_quantiles(spark, tables(scale)).collect()}
    approx = {r.q: r.payment for r in payments.approx_payment_quantiles(spark, tables(scale)).collect()}
    for q in (0.5, 0.9, 0.99):
        # Brute force: the smallest value with at least q*N values at or below it.
        expected = next(v for i, v in enumerate(values) if i + 1 >= Fraction(str(q)) * n)
        assert exact[q] == expected
        lo, hi = bisect.bisect_left(values, approx[q]), bisect.bisect_right(values, approx[q])
        assert hi > lo
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_legacy_combiner_frequency_matches_brute_force(spark):
    # Made-up prose, one list per file.
    files = {"f1": ["a b a", "c"], "f2": ["a b", "d d"], "f3": ["b"]}
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = [(r.words, r.cnt) for r in prose.legacy_combiner_frequency_of(lines).collect()]

    summed: Counter = Counter()
    for name, text in files.items():
        local = Counter(w for line in text for w in line.split())
        inverted: dict[int, list[str]] = {}
        for word, cnt in local.items():
            inverted.setdefault(cnt, []).append(word)
        for cnt, words in inverted.items():
            summed[",".join(sorted(words))] += cnt
    final: dict[int, list[str]] = {}
    for key, cnt in summed.items():
        final.setdefault(cnt, []).append(key)
    expected = sorted(((",".join(sorted(keys)), cnt) for cnt, keys in final.items()), key=lambda r: -r[1])
    assert got == expected


def test_frequent_items_bounds_on_skewed_keys(spark):
    from linetally.operators.stats import frequent_items

    # Made-up skewed keys: a few heavy ones and thousands of singletons, in many partitions.
    keys = [f"hot{i}" for i in range(5) for _ in range(400 * (i + 1))] + [f"k{i}" for i in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(6)
    exact = Counter(keys)
    rows = [(r.key, r.cnt_est) for r in frequent_items(df, "key", 0.05, 0.01).collect()]
    check_heavy_hitters(rows, exact, 0.05, 0.01)
    assert {k for k, _ in rows} >= {"hot2", "hot3", "hot4"}
