"""Requests, visits, status codes and follow-up searches on hand-made lines with hand-derived results."""

from __future__ import annotations

import datetime as dt

from linetally.operators import extract
from linetally.plans import requests, search_users
from linetally.sources.lines import LINE_SCHEMA

# All lines below are made up for the tests.
ARRIVED = dt.datetime(2026, 11, 2)


def line_table(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, ARRIVED, line) for i, line in enumerate(lines)], LINE_SCHEMA)


def store(spark, folder, table, *frames):
    frame = frames[0]
    for other in frames[1:]:
        frame = frame.union(other)
    frame.write.parquet(f"{folder}/{table}.parquet")


def request(ip="1.2.3.4", time="02/Nov/2026:10:00:00", target="/a", status="200", size="10"):
    return f'{ip} - - [{time} +0000] "GET {target} HTTP/1.1" {status} {size} "-" "agent x"'


GOOD = [request(), request(size="-"), request(target="/é?x=[1]"), request().replace('"-" "agent x"', '"" ""')]
BAD = ["", "x", request() + " ", " " + request(), request(size="9223372036854775808"), request(size="+1"), request(status="20"),
       request(time="31/Nov/2026:10:00:00"), request().replace("GET /a", "GET  /a"), request().replace("- -", "-"), request().replace("[", "[["),
       request().replace('" 200', '"  200'), request().replace("HTTP/1.1", ""), request() + "\n", request().replace("agent", 'ag"ent')]


def test_whole_request_lines_only(spark):
    parsed = extract.parse_requests(line_table(spark, "access/2026-11-02/a.log", [*GOOD, *BAD, None])).orderBy("line_no")
    assert [row.status for row in parsed.collect()] == ["good"] * len(GOOD) + ["malformed"] * len(BAD) + ["null"]


def test_requests_and_malformed_lines_are_written_once(spark, scratch):
    lines = line_table(spark, "access/2026-11-02/a.log", [*GOOD, *BAD, None])
    requests.write_requests(lines.union(lines), f"{scratch}/out")
    written = spark.read.parquet(f"{scratch}/out/requests").orderBy("line_no").collect()
    assert written[1].asDict() == {
        "file_name": "access/2026-11-02/a.log", "line_no": 2, "ip": "1.2.3.4", "event_time": dt.datetime(2026, 11, 2, 10), "method": "GET",
        "target": "/a", "status": 200, "bytes": None, "referer": "-", "agent": "agent x"}
    assert [row.line_no for row in written] == [1, 2, 3, 4]
    assert spark.read.parquet(f"{scratch}/out/malformed").count() == len(BAD)


def test_page_traffic(spark, scratch):
    lines = [request(target="/p?a"), request(target="/p", status="404", size="-"), request("5.6.7.8", target="/p", status="500"), request(target="/p/"), "x"]
    first = line_table(spark, "access/2026-11-02/a.log", lines)
    store(spark, scratch, "access_log", first, first)
    assert sorted(map(tuple, requests.page_traffic_report(spark, scratch).collect())) == [("/p", 3, 2, 2, 20), ("/p/", 1, 1, 0, 10)]


def test_status_codes(spark, scratch):
    time = "[02/Nov/2026:10:59:59 +0000]"
    lines = [request(), request(), request(time="02/Nov/2026:11:00:00", status="404"), f'{time} "x" 301', f'{time} "" 302 "y" 999', f'{time} "x" 3011', f'{time} "x"  301',
             f'{time} x 301', f'{time} "x 301', None, '"x" 301 ']
    store(spark, scratch, "access_log", line_table(spark, "access/2026-11-02/a.log", lines))
    ten, eleven = dt.datetime(2026, 11, 2, 10), dt.datetime(2026, 11, 2, 11)
    assert sorted(map(tuple, requests.status_code_counts(spark, scratch).collect())) == [(ten, 200, 2), (ten, 301, 1), (ten, 302, 1), (eleven, 404, 1)]


def test_busiest_addresses_of_each_day_keep_ties_in_order(spark, scratch):
    monday = line_table(spark, "access/2026-11-02/a.log", ["a", "b", "b", "c", "d", "d", "d", None])
    tuesday = line_table(spark, "access/2026-11-03/a.log", ["z"])
    store(spark, scratch, "access_log", monday, tuesday, line_table(spark, "access/today/a.log", ["a"]))
    days = dt.date(2026, 11, 2), dt.date(2026, 11, 3)
    found = [tuple(row) for row in requests.busiest_ips_by_day(spark, scratch, k=3).collect()]
    assert found == [(days[0], "d", 3), (days[0], "b", 2), (days[0], "a", 1), (days[0], "c", 1), (days[1], "z", 1)]
    assert [row.ip for row in requests.busiest_ips_by_day(spark, scratch, k=2).collect()] == ["d", "b", "z"]


def test_visits(spark):
    times = ["02/Nov/2026:23:40:00", "03/Nov/2026:00:10:00", "03/Nov/2026:00:10:00", "03/Nov/2026:00:40:01", "03/Nov/2026:05:00:00"]
    lines = [request(time=time) for time in reversed(times)] + [request("9.9.9.9", time=times[0]), "no time"]
    found = sorted(map(tuple, requests.visits_of(line_table(spark, "access/x/a.log", lines)).collect()))
    at = lambda day, *clock: dt.datetime(2026, 11, day, *clock)
    assert found == [("1.2.3.4", at(2, 23, 40), at(3, 0, 10), 3), ("1.2.3.4", at(3, 0, 40, 1), at(3, 0, 40, 1), 1),
                     ("1.2.3.4", at(3, 5), at(3, 5), 1), ("9.9.9.9", at(2, 23, 40), at(2, 23, 40), 1)]


def search_lines(spark, *lines, day="2026-11-02"):
    return line_table(spark, f"search/{day}/a.log", [None if line is None else "\t".join(line) for line in lines])


def test_queries_per_user(spark, scratch):
    lines = search_lines(spark, ("t", "007", "[a]"), ("t", "007", "a"), ("t", "007", "A"), ("t", "", "b"), ("t", "7"), None)
    store(spark, scratch, "search_log", lines)
    assert sorted(map(tuple, search_users.queries_per_user(spark, scratch).collect())) == [("", 1, 1), ("007", 3, 2)]


def test_follow_ups(spark):
    lines = search_lines(
        spark, ("10:29:00", "u", "a"), ("10:31:00", "u", "b"), ("10:31:00", "u", "b"), ("11:01:00", "u", "c"), ("11:31:01", "u", "d"),
        ("10:00:00", "v", "a"), ("10:00:01", "v", "b"), ("10:00:02", "v", "a"), ("10:00:03", "v", "b"), ("25:00:00", "v", "x"), ("23:59:59", "w", "a"))
    lines = lines.union(search_lines(spark, ("00:00:01", "w", "b"), day="2026-11-03"))
    found = sorted(map(tuple, search_users.follow_ups_of(lines).collect()))
    assert found == [("a", "b", 4, 3), ("b", "a", 1, 1), ("b", "c", 1, 1)]
