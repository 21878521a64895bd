"""Streaming and incremental jobs: per-batch results, restarts and exactly-once merging."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from compare import diff
from conftest import tables
from linetally.plans import access, payments, prose, search
from linetally.sources.lines import read_line_table, stream_line_folder
from linetally.streaming import jobs
from linetally.streaming.incremental import IncrementalCounts


def deliver(table: str, landing: str, groups: int, only: list[int] | None = None) -> list[str]:
    """Split a line table by file into ``groups`` arrival-ordered Parquet files in ``landing``."""
    data = pq.read_table(os.path.join(tables("odd"), f"{table}.parquet")).to_pandas()
    files = data.groupby("file_name")["arrived_at"].min().sort_values().index.tolist()
    size = -(-len(files) // groups)
    os.makedirs(landing, exist_ok=True)
    written = []
    for g in range(groups):
        if only is not None and g not in only:
            continue
        part = data[data.file_name.isin(files[g * size:(g + 1) * size])]
        path = os.path.join(landing, f"delivery-{g:02d}.parquet")
        part.to_parquet(path, index=False)
        written.append(path)
    return written


def batch_lines(spark, landing):
    return read_line_table(spark, landing)


def test_word_count_stream_resumes_without_double_counting(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    landing = os.path.join(scratch, "landing")
    folders = jobs.StreamFolders.under(os.path.join(scratch, "job"))
    deliver("prose_lines", landing, 3, only=[0, 1])
    jobs.run_word_count(stream_line_folder(spark, landing, max_files_per_trigger=1), folders)
    table = jobs.keyed_counts_table(spark, folders, ["word"], "word string, cnt bigint")
    assert not diff(table.collect(), prose.word_counts_of(batch_lines(spark, landing)).collect())

    deliver("prose_lines", landing, 3, only=[2])
    jobs.run_word_count(stream_line_folder(spark, landing, max_files_per_trigger=1), folders)
    from linetally.streaming.store import BatchLog

    assert BatchLog(spark, f"{folders.store}/counts").snapshot_ids() == [1]
    table = jobs.keyed_counts_table(spark, folders, ["word"], "word string, cnt bigint")
    expected = prose.word_count(spark, tables("odd"))
    assert not diff(table.collect(), expected.collect())


def test_query_count_stream_counts_and_quarantines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = jobs.StreamFolders.under(os.path.join(scratch, "job"))
    deliver("search_log", landing, 4)
    jobs.run_query_count(stream_line_folder(spark, landing, max_files_per_trigger=1), folders)
    table = jobs.keyed_counts_table(spark, folders, ["query"], "query string, cnt bigint")
    assert not diff(table.collect(), search.query_count(spark, tables("odd")).collect())
    quarantine = spark.read.parquet(os.path.join(folders.store, "quarantine"))
    from linetally.operators import extract

    expected = extract.malformed_rows(extract.parse_queries(read_line_table(spark, landing)), "search_log")
    assert not diff(quarantine.collect(), expected.collect())


def test_top_queries_and_top_payments_streams_match_batch(spark, scratch):
    landing_q = os.path.join(scratch, "landing-q")
    landing_p = os.path.join(scratch, "landing-p")
    deliver("search_log", landing_q, 3)
    deliver("payment_lines", landing_p, 3)
    fq = jobs.StreamFolders.under(os.path.join(scratch, "q"))
    fp = jobs.StreamFolders.under(os.path.join(scratch, "p"))
    jobs.run_top_queries(stream_line_folder(spark, landing_q, max_files_per_trigger=1), fq)
    jobs.run_top_payments(stream_line_folder(spark, landing_p, max_files_per_trigger=1), fp)
    from linetally.streaming.store import BatchLog

    top = BatchLog(spark, f"{fq.store}/top").latest("query string, cnt bigint")
    assert len(BatchLog(spark, f"{fq.store}/top").committed_ids()) == 3
    assert not diff(top.collect(), search.top_queries(spark, tables("odd")).select("query", "cnt").collect())
    got = jobs.top_payments_table(spark, fp)
    assert got.collect() == payments.top_payments(spark, tables("odd")).collect()


def test_hourly_stream_separates_late_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = jobs.StreamFolders.under(os.path.join(scratch, "job"))
    deliver("access_log", landing, 3)
    jobs.run_hourly_ip_hits(stream_line_folder(spark, landing, max_files_per_trigger=1), folders)
    late = spark.read.parquet(os.path.join(folders.store, "late", "batches")).drop("batch_id")
    expected_late = access.late_access_lines(spark, tables("odd")).drop("delay_seconds")
    assert not diff(late.collect(), expected_late.collect())
    hits = jobs.hourly_hits_table(spark, folders)
    on_time = access.event_hours_of(read_line_table(spark, landing)).where(~access.is_late())
    from linetally.operators import aggregate as agg

    assert not diff(hits.collect(), agg.count_by(on_time, ["ip", "hour_start"], alias="hits").collect())
    closed = jobs.closed_hours(spark, folders).collect()
    assert 0 < len(closed) <= hits.count()
    final = spark.read.parquet(os.path.join(folders.store, "final", "batches")).drop("batch_id")
    assert not diff(final.collect(), closed)


def test_hourly_stream_parses_each_line_once(spark, scratch, monkeypatch):
    """What the logs are made from holds parsed columns only; the lines are made up, and the last one is NULL but moves the clock."""
    from linetally.sources.lines import LINE_SCHEMA

    at = lambda hour: datetime(2026, 11, 1, hour, 30)
    lines = ["10.0.0.1 - - [01/Nov/2026:01:10:00 +0000] x", "10.0.0.1 - - [01/Nov/2026:01:20:00 +0000] x", "no time", "", " [01/Nov/2026:01:00:00 +0000]", "10.0.0.2 [31/Nov/2026:01:00:00 +0000]"]
    rows = [("a", i, at(1), line) for i, line in enumerate(lines)] + [("b", 1, at(9), "10.0.0.3 - - [01/Nov/2026:02:00:00 +0000] x"), ("b", 2, at(12), None)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing")
    plans, write = [], jobs.BatchLog.write

    def noted(log, df, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0])
        return write(log, df, batch_id)

    monkeypatch.setattr(jobs.BatchLog, "write", noted)
    folders = jobs.StreamFolders.under(f"{scratch}/job")
    jobs.run_hourly_ip_hits(stream_line_folder(spark, f"{scratch}/landing"), folders)
    assert len(plans) == 4 and not any("regexp_extract" in plan for plan in plans)
    stored = lambda log: sorted(tuple(row)[:-1] for row in spark.read.parquet(f"{folders.store}/{log}/batches").collect())
    hour = datetime(2026, 11, 1, 1)
    assert stored("final") == [("", hour, 1), ("10.0.0.1", hour, 2)]
    assert [row[:3] for row in stored("late")] == [("b", 1, "10.0.0.3")]
    assert stored("clock") == [(at(12),)]


def test_closing_hours_skips_those_closed_before(spark, scratch, monkeypatch):
    """Also in a store whose first batches lack the column that rows are skipped by."""
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    landing, folders = f"{scratch}/landing", jobs.StreamFolders.under(f"{scratch}/job")
    plans, write = [], jobs.BatchLog.write
    monkeypatch.setattr(jobs.BatchLog, "write", lambda log, df, batch_id: write(log, df.drop("start_second"), batch_id))
    deliver("access_log", landing, 6, only=[0, 1, 2])
    jobs.run_hourly_ip_hits(stream_line_folder(spark, landing, max_files_per_trigger=1), folders)

    def noted(log, df, batch_id):
        if log.root.endswith("/final"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(log, df, batch_id)

    monkeypatch.setattr(jobs.BatchLog, "write", noted)
    deliver("access_log", landing, 6, only=[3, 4, 5])
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # plans name all filters of a scan
    try:
        jobs.run_hourly_ip_hits(stream_line_folder(spark, landing, max_files_per_trigger=1), folders)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    final = spark.read.parquet(f"{folders.store}/final/batches").drop("batch_id")
    assert not diff(final.collect(), jobs.closed_hours(spark, folders).collect())
    assert len(plans) == 3 and all("GreaterThanOrEqual(start_second," in plan for plan in plans)


def test_incremental_merge_counts_each_file_once(spark, scratch):
    lines = read_line_table(spark, os.path.join(tables("odd"), "prose_lines.parquet"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = lines.where(lines.file_name.isin(files[: len(files) // 2]))
    store = IncrementalCounts(spark, os.path.join(scratch, "store"), "word")
    assert store.merge(first, prose.word_counts_of) == 1
    assert store.merge(first, prose.word_counts_of) is None
    assert store.merge(lines, prose.word_counts_of) == 2
    assert store.merge(lines, prose.word_counts_of) is None
    assert not diff(store.table().collect(), prose.word_count(spark, tables("odd")).collect())


def test_stopped_merge_leaves_table_unchanged(spark, scratch):
    lines = read_line_table(spark, os.path.join(tables("odd"), "prose_lines.parquet"))
    store = IncrementalCounts(spark, os.path.join(scratch, "store"), "word")

    def broken(df):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.merge(lines, broken)
    assert store.table().count() == 0
    store.merge(lines, prose.word_counts_of)
    assert not diff(store.table().collect(), prose.word_count(spark, tables("odd")).collect())


def test_batch_log_snapshots_fold_older_batches(spark, scratch):
    from linetally.streaming.store import BatchLog, add_view, upsert_view

    log = BatchLog(spark, os.path.join(scratch, "log"))
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 1), ("a", 1)]]
    for i, rows in enumerate(batches):
        assert log.write(spark.createDataFrame(rows, "k string, n bigint"), i)
    assert not log.write(spark.createDataFrame(batches[0], "k string, n bigint"), 0)
    schema = "k string, n bigint"
    assert log.compact(lambda f: add_view(f, ["k"], "n"), schema, 1)
    assert sorted(map(tuple, add_view(log.read(schema), ["k"], "n").collect())) == [("a", 5), ("b", 2), ("c", 1)]
    newest = BatchLog(spark, os.path.join(scratch, "log2"))
    for i, rows in enumerate(batches):
        newest.write(spark.createDataFrame(rows, schema), i)
    newest.compact(lambda f: upsert_view(f, ["k"], ["n"]), schema, 1)
    assert sorted(map(tuple, upsert_view(newest.read(schema), ["k"], ["n"]).collect())) == [("a", 1), ("b", 2), ("c", 1)]


def test_history_merge_counts_each_file_once(spark, scratch):
    from linetally.plans import saved_counts
    from linetally.streaming.incremental import merge_ip_counts_with_history

    access_lines = read_line_table(spark, os.path.join(tables("odd"), "access_log.parquet"))
    saved_lines = read_line_table(spark, os.path.join(tables("odd"), "hit_counts.parquet"))
    store = os.path.join(scratch, "store")
    merge_ip_counts_with_history(spark, store, access_lines, saved_lines)
    table = merge_ip_counts_with_history(spark, store, access_lines, saved_lines)
    expected = saved_counts.ip_count_with_history(spark, tables("odd"))
    assert not diff(table.collect(), expected.collect())


def test_history_merge_sets_malformed_saved_lines_aside(spark, scratch):
    from linetally.sources.lines import LINE_SCHEMA
    from linetally.streaming.incremental import merge_ip_counts_with_history

    at = datetime(2026, 11, 1)
    saved = spark.createDataFrame([("c", 1, at, "10.0.0.1\t5"), ("c", 2, at, "10.0.0.1\tmany"), ("c", 3, at, "10.0.0.2")], LINE_SCHEMA)
    fresh = spark.createDataFrame([("a", 1, at, "10.0.0.1 - -")], LINE_SCHEMA)
    store = os.path.join(scratch, "store")
    for _ in range(2):
        table = merge_ip_counts_with_history(spark, store, fresh, saved)
    assert [tuple(r) for r in table.collect()] == [("10.0.0.1", 6)]
    aside = IncrementalCounts(spark, store, "ip").malformed_lines()
    assert sorted(r.line_no for r in aside.collect()) == [2, 3]


def test_stored_rows_do_not_grow_with_the_number_of_batches(spark, scratch):
    from linetally.streaming.store import BatchLog, add_view

    log = BatchLog(spark, os.path.join(scratch, "log"))
    stored = []
    for i in range(12):
        log.write(spark.createDataFrame([("a", 1), ("b", i)], "k string, n bigint").coalesce(1), i)
        if i % 2:
            log.compact(lambda frame: add_view(frame, ["k"], "n"), "k string, n bigint", i)
            stored.append(len(log.committed_ids()) + len(log.snapshot_ids()))
    assert stored[-1] == stored[1]
    assert sorted(map(tuple, add_view(log.read("k string, n bigint"), ["k"], "n").collect())) == [("a", 12), ("b", 66)]


def test_a_log_keeps_batches_of_earlier_runs(spark, scratch):
    from linetally.streaming.store import BatchLog

    root = os.path.join(scratch, "log")
    BatchLog(spark, root).write(spark.range(1), 0)
    later = BatchLog(spark, root)
    later.write(spark.range(1), 1)
    later.remove_written(1)
    assert later.committed_ids() == [0]


@pytest.mark.parametrize("changed, expected", [
    ([("c", 4)], [("a", 5), ("c", 4)]),  # c overtakes b
    ([("b", 5)], None),  # a and b are level now, so the second place goes to a query seen long ago
    ([("b", 5), ("c", 6)], [("a", 5), ("b", 5), ("c", 6)]),
])
def test_top_counts_after_a_batch(spark, changed, expected):
    schema = "query string, cnt bigint"
    before = spark.createDataFrame([("a", 5), ("b", 3)], schema)
    top = jobs._top_after(spark.createDataFrame(changed, schema), before, 2)
    assert (None if top is None else sorted(map(tuple, top.collect()))) == expected


def test_streams_with_folded_state_match_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    for table in ("search_log", "payment_lines", "access_log"):
        deliver(table, os.path.join(scratch, table), 6)
    folders = {name: jobs.StreamFolders.under(os.path.join(scratch, "job", name)) for name in ("q", "p", "h")}
    stream = lambda table: stream_line_folder(spark, os.path.join(scratch, table), max_files_per_trigger=1)
    jobs.run_top_queries(stream("search_log"), folders["q"])
    jobs.run_top_payments(stream("payment_lines"), folders["p"])
    jobs.run_hourly_ip_hits(stream("access_log"), folders["h"])
    from linetally.streaming.store import BatchLog

    top = BatchLog(spark, f"{folders['q'].store}/top").latest("query string, cnt bigint")
    assert not diff(top.collect(), search.top_queries(spark, tables("odd")).select("query", "cnt").collect())
    assert jobs.top_payments_table(spark, folders["p"]).collect() == payments.top_payments(spark, tables("odd")).collect()
    final = spark.read.parquet(os.path.join(folders["h"].store, "final", "batches")).drop("batch_id")
    assert not diff(final.collect(), jobs.closed_hours(spark, folders["h"]).collect())


def test_merges_read_one_snapshot_and_the_runs_after_it(spark, scratch, monkeypatch):
    from linetally.streaming import incremental

    monkeypatch.setattr(incremental, "SNAPSHOT_EVERY", 2)
    lines = read_line_table(spark, os.path.join(tables("odd"), "prose_lines.parquet"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    store = IncrementalCounts(spark, os.path.join(scratch, "store"), "word")
    for i in range(3):
        assert store.merge(lines.where(lines.file_name.isin(files[i::3])), prose.word_counts_of) == i + 1
    assert len(store.table().inputFiles()) > 0 and not any("/run=1/" in f or "/run=2/" in f for f in store.table().inputFiles())
    assert store.merge(lines, prose.word_counts_of) is None
    assert not diff(store.table().collect(), prose.word_count(spark, tables("odd")).collect())


STREAMS = {
    "prose_lines": [(jobs.word_count_streaming, prose.word_count)],
    "search_log": [(jobs.query_count_streaming, search.query_count), (jobs.top_queries_streaming, search.top_queries)],
    "access_log": [(jobs.ip_count_streaming, access.ip_count)],
    "payment_lines": [(jobs.top_payments_streaming, payments.top_payments)],
}


@pytest.mark.parametrize("table", STREAMS)
def test_tables_of_many_part_files_are_streamed_whole(spark, scratch, table):
    deliver(table, os.path.join(scratch, f"{table}.parquet"), 3)
    for streamed, batch in STREAMS[table]:
        assert [tuple(r) for r in streamed(spark, scratch).collect()] == [tuple(r) for r in batch(spark, scratch).collect()]


def test_hourly_hits_of_many_part_files(spark, scratch):
    deliver("access_log", os.path.join(scratch, "access_log.parquet"), 3)
    hits = jobs.hourly_ip_hits_streaming(spark, scratch)
    on_time = access.event_hours_of(read_line_table(spark, os.path.join(scratch, "access_log.parquet"))).where(~access.is_late())
    assert hits.agg({"hits": "sum"}).first()[0] == on_time.count()


def test_a_missing_table_is_not_an_empty_stream(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.word_count_streaming(spark, scratch)
