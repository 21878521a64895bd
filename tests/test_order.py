"""Ordered queries return their rows in the order they promise; strings compare by their UTF-8 bytes."""

from __future__ import annotations

import pytest

from conftest import tables
from linetally.plans import access, pairs, payments, prose, quality, requests, saved_counts, scores, search

# Columns by which each query's rows follow each other; a minus sign marks descending ones.
ORDERS = {
    access.ip_count: "ip", access.ip_ranking: "cnt ip", access.ips_by_frequency: "-cnt", access.busiest_ips: "-cnt ip", access.approx_busiest_ips: "-cnt_est ip",
    pairs.sorted_distinct_pairs: "k1 k2", pairs.sorted_pairs_with_duplicates: "k1 k2", pairs.pair_counts: "k1 k2", pairs.second_keys_per_first: "k1",
    payments.top_payments: "-payment", payments.bottom_payments: "payment", payments.payers_by_payment: "-payment",
    payments.payment_total_per_user: "user_id", payments.top_paying_users: "-total user_id",
    prose.word_count: "word", prose.words_by_frequency: "-cnt", prose.word_counts_by_frequency_long: "-cnt word", prose.words_by_frequency_capped: "-cnt",
    prose.legacy_combiner_word_frequency: "-cnt", prose.top_words: "-cnt word", prose.word_count_by_language: "lang word",
    prose.word_count_per_file: "file_name word", prose.word_document_frequency: "word",
    quality.malformed_line_report: "table_name", quality.redelivered_files_report: "table_name file_name", requests.busiest_ips_by_day: "day -cnt ip",
    saved_counts.rank_saved_counts: "cnt ip", saved_counts.merge_count_tables: "ip", saved_counts.ip_count_with_history: "ip",
    scores.extreme_scores: "-score", scores.top_scores: "-score", scores.last_name_by_score: "score",
    search.query_count: "query", search.top_queries: "-cnt query", search.queries_by_frequency: "-cnt", search.daily_query_count: "day query",
    search.approx_top_queries: "-cnt_est query",
}


def precedes(one, other, columns) -> bool:
    for column in columns:
        a, b = (row[column.removeprefix("-")] for row in (one, other))
        a, b = (value.encode() if isinstance(value, str) else value for value in (a, b))
        if a != b:
            return (a > b) if column.startswith("-") else (a < b)
    return True


@pytest.mark.parametrize("query", ORDERS, ids=lambda query: query.__name__)
def test_rows_come_in_order(spark, query):
    """With many small partitions, so that rows which merely happen to be sorted don't pass."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = query(spark, tables("odd")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(precedes(one, other, ORDERS[query].split()) for one, other in zip(rows, rows[1:]))
