"""Open visits, page paths, address blocks and unusual hours on made-up lines with hand-derived results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linetally.operators.sessions import number_by_session
from linetally.plans import visits
from linetally.plans.traffic import busy_blocks_of, new_ips_of, unusual_hours_of
from linetally.plans.visits import common_paths_of, open_visits_of, page_sequences_of
from linetally.sources.lines import LINE_SCHEMA

ARRIVED = dt.datetime(2026, 11, 2)


def at(minute, second=0, day=2):
    return dt.datetime(2026, 11, day) + dt.timedelta(minutes=minute, seconds=second)


def request(ip, time, target="/"):
    return f'{ip} - - [{time:%d/%b/%Y:%H:%M:%S} +0000] "GET {target} HTTP/1.1" 200 1 "-" "x"'


def test_visits_open_over_midnight_and_quiet_days(spark):
    spans = [(at(1438, 59), at(1441)), (at(1439), at(1439, 5)), (at(10, day=5), at(10, day=5)), (at(1000, day=6), at(1440 + 1440 + 1, day=6))]
    found = {row.minute_start: row.visits for row in open_visits_of(spark.createDataFrame(spans, "session_start timestamp, session_end timestamp")).collect()}
    expected = {at(1438): 1, at(1439): 2, at(1440): 1, at(1441): 1, at(10, day=5): 1}
    assert found == expected | {at(minute, day=6): 1 for minute in range(1000, 2882)}
    assert open_visits_of(spark.createDataFrame([], "session_start timestamp, session_end timestamp")).count() == 0


@pytest.mark.parametrize("stretch", [4, 1000])
def test_paths_of_an_endless_visit(spark, monkeypatch, stretch):
    """One address never pauses; a path that it takes many times counts once."""
    monkeypatch.setattr(visits, "STRETCH", stretch)
    lines = [request("1.1.1.1", at(10 * i), f"/{'abcd'[i % 4]}?q") for i in range(200)]
    lines += [request("2.2.2.2", at(0), "/a"), request("2.2.2.2", at(30), "/b"), request("2.2.2.2", at(61), "/c"), "x", None]
    table = spark.createDataFrame([("f", i, ARRIVED, line) for i, line in enumerate(lines)], LINE_SCHEMA)
    found = {row.path: row.visits for row in common_paths_of(table, visits_per_path=3).collect()}
    pages = ["/a", "/b", "/c", "/d"] * 3
    expected = {" ".join(pages[i:i + length]): 1 for i in range(4) for length in (2, 3, 4, 5)}
    assert found == expected | {"/a /b": 2}
    assert [row.path for row in common_paths_of(table, visits_per_path=2).collect()] == ["/a /b"]
    assert common_paths_of(table, visits_per_path=1).count() == 0


def test_a_visit_is_one_row_unless_it_is_very_long(spark, monkeypatch):
    monkeypatch.setattr(visits, "STRETCH", 6)
    lines = [request("1.1.1.1", at(i), f"/{i}") for i in range(3)] + [request("1.1.1.1", at(60 + i), f"/{i}") for i in range(9)]
    table = spark.createDataFrame([("f", i, ARRIVED, line) for i, line in enumerate(lines)], LINE_SCHEMA)
    found = {(row.visit, row.opens, row.whole, row.starts, len(row.pages)) for row in page_sequences_of(table).collect()}
    assert found == {(1, True, True, 3, 3), (4, True, False, 2, 6), (4, False, False, 6, 7), (4, False, False, 1, 1)}


def test_address_blocks(spark):
    hits = {"10.0.0.1": 50, "10.0.0.2": 9, "10.0.0.3": 9, "10.0.7.1": 2, "10.9.0.1": 15, "2001:DB8::1": 6, "2001:0db8:0:0:0:0:0:1": 6, "2001:db8::0.0.0.2": 3,
            "10.0.0.01": 99, "::1%eth0": 99, "": 99, "-": 99, "1.2.3": 99}
    found = {row.block: (row.hits, row.own_hits) for row in busy_blocks_of(spark.createDataFrame(list(hits.items()), "ip string, cnt long"), lines_per_block=10).collect()}
    assert found == {"10.0.0.1/32": (50, 50), "10.9.0.1/32": (15, 15), "10.0.0.0/24": (68, 18), "2001:0db8:0000:0000:0000:0000:0000:0001/128": (12, 12)}


def test_hours_without_lines_are_unusual(spark):
    rows = [(f"access/2026-11-0{day}/a.log", hour * 10 + i, ARRIVED, request("1.1.1.1", at(60 * hour, day=day)))
            for day, hour, n in ((1, 5, 4), (2, 5, 4), (4, 5, 9), (1, 7, 1), (4, 9, 1)) for i in range(n)]
    rows += [("access/2026-11-01/a.log", 999, ARRIVED, request("1.1.1.1", at(0, day=7))), ("access/none/a.log", 1, ARRIVED, None)]
    found = {row.hour_start: (row.hits, row.expected) for row in unusual_hours_of(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert found == {at(300, day=3): (0, 4.0), at(300, day=4): (9, 4.0), at(420, day=1): (1, 0.0), at(540, day=4): (1, 0.0)}


def test_new_addresses_by_file_date(spark):
    rows = [("access/2026-11-02/a", 1, ARRIVED, "a x"), ("access/2026-11-01/b", 1, ARRIVED, "a"), ("access/2026-11-02/a", 2, ARRIVED, " b"),
            ("access/2026-11-03/a", 1, ARRIVED, "a"), ("access/2026-13-01/a", 1, ARRIVED, "c"), ("access/2026-11-03/a", 2, ARRIVED, None)]
    found = {row.day.day: (row.ips, row.new_ips) for row in new_ips_of(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert found == {1: (1, 1), 2: (2, 1), 3: (1, 0)}


def test_session_rows_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def key(_):
        made.add(1)
        return "k"

    rows = spark.range(4).select(key("id").alias("key"), F.timestamp_seconds("id").alias("time"), "id")
    assert {(row.id, row.n, row.session) for row in number_by_session(rows, "key", "time", ["id"], 30).collect()} == {(i, i + 1, 1) for i in range(4)}
    assert made.value == 4
