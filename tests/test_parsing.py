"""Parsing rules against plain-Python statements of the same rules, and order invariance."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.operators import extract
from linetally.plans import payments, scores

CTL = "".join(chr(c) for c in range(0x21))
INT = re.compile(r"[+-]?[0-9]+")


def java_trim(s: str) -> str:
    return s.strip(CTL)


def checked(text: str | None, bits: int):
    if text is None or not INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def expected_pair(line: str):
    parts = line.rstrip(" ").split(" ")
    if len(parts) < 2:
        return None
    k1, k2 = checked(java_trim(parts[0]), 64), checked(parts[1], 64)
    return None if k1 is None or k2 is None else (k1, k2)


def expected_payment(line: str):
    parts = line.rstrip(",").split(",")
    if len(parts) < 3:
        return None
    value = checked(parts[2], 32)
    return None if value is None else (parts[1], value)


def expected_upper_words(line: str) -> list[str]:
    return [w for w in (java_trim(p).upper() for p in line.split(" ")) if w]


PIECES = st.sampled_from(["1", "-7", "+3", "007", "9223372036854775807", "9223372036854775808", "2147483648",
                          "x", "", " ", "\t", ",", "a", "ß", "1.5", "\x0b", "　", "-", "+"])
LINES = st.lists(st.builds("".join, st.lists(PIECES, max_size=6)), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(LINES)
def test_pair_and_payment_parsing(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, line string")
    got = {r.line_no: (r.k1, r.k2) for r in extract.well_formed(extract.parse_pairs(df)).collect()}
    want = {i: expected_pair(line) for i, line in enumerate(lines) if expected_pair(line) is not None}
    assert got == want
    got = {r.line_no: (r.user_id, r.payment) for r in extract.well_formed(extract.parse_payments(df)).collect()}
    want = {i: expected_payment(line) for i, line in enumerate(lines) if expected_payment(line) is not None}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(LINES)
def test_upper_words_match_java_rules(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, line string")
    got = sorted((r.line_no, r.pos, r.word) for r in extract.tokenize_upper(df, keep=("line_no",)).collect())
    want = sorted((i, p + 1, w) for i, line in enumerate(lines) for p, w in enumerate(expected_upper_words(line)))
    assert got == want


def test_order_dependent_results_ignore_partitioning(spark):
    # Made-up order lines spread over three files that arrive in a known order.
    rows = []
    for f in range(3):
        for n in range(1, 41):
            rows.append((f"orders/{f}.csv", n, f"2026-11-0{f + 1} 00:00:00", f"{n},u{(n * 7 + f) % 9},{(n % 6) * 100},p"))
    base = spark.createDataFrame(rows, "file_name string, line_no long, arrived_at string, line string")
    base = base.withColumn("arrived_at", base.arrived_at.cast("timestamp"))
    one = payments.top_payments_of(base.coalesce(1)).collect()
    many = payments.top_payments_of(base.repartition(7)).collect()
    assert one == many
    scored = base.withColumn("line", base.line.substr(1, 1))
    names = scores.last_names_of(scored.selectExpr("file_name", "line_no", "arrived_at", "concat('n', line_no, ' ', line_no % 5) AS line"))
    by_one = sorted(names.collect())
    by_many = sorted(scores.last_names_of(scored.repartition(5).selectExpr(
        "file_name", "line_no", "arrived_at", "concat('n', line_no, ' ', line_no % 5) AS line")).collect())
    assert by_one == by_many
    assert sorted(r.name for r in by_one) == sorted(f"n{36 + i}" for i in range(5))


def test_strict_mode_fails_even_when_no_parsed_column_is_used(spark):
    import pytest

    # Made-up search lines; the second has only two fields.
    df = spark.createDataFrame([(1, "a\tb\t[q]"), (2, "a\tb")], "line_no long, line string")
    with pytest.raises(Exception, match="malformed line"):
        extract.well_formed(extract.parse_queries(df), "fail").count()
    assert extract.well_formed(extract.parse_queries(df), "drop").count() == 1


def test_ranking_directions(spark):
    from linetally.plans.access import ip_ranking_of

    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "ip string, cnt long")
    assert [tuple(r) for r in ip_ranking_of(counts).collect()] == [(1, "d"), (2, "a"), (2, "b"), (5, "c")]
    assert [tuple(r) for r in ip_ranking_of(counts, descending=True, k=2).collect()] == [(5, "c"), (2, "a")]


WORDS = st.lists(st.text(st.sampled_from(["a", "b", "B", "ß", "é", "😀", "中", ",", "\x01", "z"]), min_size=1, max_size=4),
                 min_size=1, max_size=80)


@settings(max_examples=8, deadline=None)
@given(WORDS)
def test_two_level_lists_follow_utf8_byte_order(spark, words):
    from linetally.operators import aggregate as agg

    # Made-up words grouped under a few keys.
    rows = [(i % 3, w) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "k int, w string")
    joined = {r.k: r.w for r in agg.concat_sorted(df, "k", "w").collect()}
    arrays = {r.k: r.w for r in agg.collect_sorted(df, "k", "w", agg.prefix_bucket("w")).collect()}
    for key in {k for k, _ in rows}:
        expected = sorted((w for k, w in rows if k == key), key=lambda w: w.encode("utf-8"))
        assert arrays[key] == expected
        assert joined[key] == ",".join(expected)


def test_log_buckets_follow_signed_64_bit_order(spark):
    from linetally.operators import aggregate as agg

    values = sorted({0, 1, -1, 2 ** 63 - 1, -(2 ** 63), 4294967296, -4294967296}
                    | {s * (2 ** e + d) for e in range(0, 63) for d in (-1, 0, 1) for s in (1, -1)
                       if -(2 ** 63) <= s * (2 ** e + d) < 2 ** 63})
    df = spark.createDataFrame([(v,) for v in values], "v long")
    rows = sorted(df.select("v", agg.log_bucket("v").alias("b")).collect())
    buckets = [r.b for r in rows]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > 200


def test_event_hours_do_not_depend_on_session_time_zone(spark):
    from pyspark.sql import functions as F

    from linetally.functions.clock import clf_event_time, hour_start

    # Made-up access lines: a valid time, an impossible date and no time at all.
    df = spark.createDataFrame(
        [("1.2.3.4 - - [01/Nov/2026:00:19:01 +0000] x",), ("1.2.3.4 - - [31/Nov/2026:00:19:01 +0000] x",), ("x",)],
        "line string",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        rows = df.select(
            F.unix_seconds(clf_event_time("line")).alias("t"), F.unix_seconds(hour_start(clf_event_time("line"))).alias("h")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r.t, r.h) for r in rows] == [(1793492341, 1793491200), (None, None), (None, None)]
