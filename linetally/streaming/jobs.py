"""Structured Streaming jobs that keep counts and rankings current as files arrive.

Each job reads a stream of line-table rows (files delivered into a folder),
keeps its running state in Spark's checkpointed state store or in a
:class:`~linetally.streaming.store.BatchLog`, and after every micro-batch
leaves a readable result table.  Progress is checkpointed in the shared
checkpoint folder, so a restarted job resumes where it stopped and no row is
lost or counted twice.

``run_*`` functions take a streaming DataFrame and folders and run until the
available input is consumed (``availableNow``) or forever (``continuous=True``
returns the running queries).  ``*_streaming(spark, tables_dir)`` functions
stream one named table of a folder of tables into a fresh work folder under
``spark.checkpoint.dir`` and return the final result table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators import aggregate as agg
from linetally.operators import extract, rank
from linetally.plans.access import LATENESS_HOURS, event_hours_of, ips_of, is_late
from linetally.plans.payments import TOP_PAYMENTS_K, payers_by_payment_of
from linetally.plans.search import TOP_QUERIES_K
from linetally.session import fresh_work_dir
from linetally.sources.lines import LINE_SCHEMA, stream_line_table
from linetally.streaming.store import BatchLog, add_view, ddl, upsert_view

# Micro-batches between two snapshots of a result log.
COMPACT_EVERY = 20


@dataclass
class StreamFolders:
    """Where a streaming job keeps its result logs and its checkpoints."""

    store: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamFolders":
        return cls(store=f"{root}/store", checkpoint=f"{root}/checkpoint")


def _start(writer, checkpoint: str, continuous: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def _finish(queries: list[StreamingQuery], continuous: bool, wait: bool = True) -> list[StreamingQuery]:
    if wait and not continuous:
        for q in queries:
            q.awaitTermination()
    return queries


# -- keyed running counts (state store + upsert log) --------------------------

def run_keyed_counts(counts: DataFrame, keys: list[str], folders: StreamFolders, continuous: bool = False, wait: bool = True) -> list[StreamingQuery]:
    """Run a streaming count aggregation and upsert changed counts after each batch."""
    log = BatchLog(counts.sparkSession, f"{folders.store}/counts")
    values = [c for c in counts.columns if c not in keys]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            log.compact(lambda frame: upsert_view(frame, keys, values), ddl(batch), batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    return _finish([_start(writer, f"{folders.checkpoint}/counts", continuous)], continuous, wait)


def keyed_counts_table(spark: SparkSession, folders: StreamFolders, keys: list[str], schema: str) -> DataFrame:
    """Current counts of a keyed-count stream."""
    log = BatchLog(spark, f"{folders.store}/counts").read(schema)
    return upsert_view(log, keys, ["cnt"])


def run_quarantine(parsed: DataFrame, table_name: str, folders: StreamFolders, continuous: bool = False, wait: bool = True) -> list[StreamingQuery]:
    """Append malformed lines of a parsed stream to a quarantine table (exactly once)."""
    bad = extract.malformed_rows(parsed, table_name)
    writer = bad.writeStream.format("parquet").option("path", f"{folders.store}/quarantine").outputMode("append")
    return _finish([_start(writer, f"{folders.checkpoint}/quarantine", continuous)], continuous, wait)


def run_word_count(lines: DataFrame, folders: StreamFolders, continuous: bool = False) -> list[StreamingQuery]:
    counts = agg.count_by(extract.upper_words(lines), "word")
    return run_keyed_counts(counts, ["word"], folders, continuous)


def run_query_count(lines: DataFrame, folders: StreamFolders, continuous: bool = False) -> list[StreamingQuery]:
    parsed = extract.parse_queries(lines)
    counts = agg.count_by(extract.well_formed(parsed).select("query"), "query")
    started = run_keyed_counts(counts, ["query"], folders, continuous, wait=False)
    started += run_quarantine(parsed, "search_log", folders, continuous, wait=False)
    return _finish(started, continuous)


def run_ip_count(lines: DataFrame, folders: StreamFolders, continuous: bool = False) -> list[StreamingQuery]:
    counts = agg.count_by(ips_of(lines).select("ip"), "ip")
    return run_keyed_counts(counts, ["ip"], folders, continuous)


QUERY_COUNT_SCHEMA = "query string, cnt bigint"


def _top_after(changed: DataFrame, before: DataFrame, k: int) -> DataFrame | None:
    """The top ``k`` counts from the last top and the changed counts, or None if they can't tell.

    Counts only grow, so a query outside both stays below the last top's
    smallest count.  It can still move up when queries of the top catch up
    with each other and leave fewer than ``k`` distinct counts.
    """
    floor, n = before.agg(F.min("cnt"), F.count_distinct("cnt")).first()
    known = before.unionByName(changed).groupBy("query").agg(F.max("cnt").alias("cnt"))
    if n < k:  # the last top held every query there was
        return rank.top_k_distinct(known, "cnt", k)
    known = known.where(F.col("cnt") >= floor)
    return rank.top_k_distinct(known, "cnt", k) if known.select("cnt").distinct().count() >= k else None


def run_top_queries(lines: DataFrame, folders: StreamFolders, k: int = TOP_QUERIES_K, continuous: bool = False) -> list[StreamingQuery]:
    """Keep query counts, and after each batch write the current top-k (ties kept).

    A batch looks at the last top and at the counts it has changed; the whole
    count table is read only when these don't settle the new top.
    """
    spark = lines.sparkSession
    counts = agg.count_by(extract.well_formed(extract.parse_queries(lines)).select("query"), "query")
    count_log = BatchLog(spark, f"{folders.store}/counts")
    top_log = BatchLog(spark, f"{folders.store}/top")

    def update(batch: DataFrame, batch_id: int) -> None:
        count_log.write(batch, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            count_log.compact(lambda frame: upsert_view(frame, ["query"], ["cnt"]), QUERY_COUNT_SCHEMA, batch_id)
        changed = spark.read.schema(QUERY_COUNT_SCHEMA).parquet(count_log.batch_path(batch_id))
        top = _top_after(changed, top_log.latest(QUERY_COUNT_SCHEMA, before=batch_id), k)
        if top is None:
            current = upsert_view(count_log.read(QUERY_COUNT_SCHEMA, up_to=batch_id), ["query"], ["cnt"])
            top = rank.top_k_distinct(current, "cnt", k)
        top_log.write(top, batch_id)
        top_log.remove_written(batch_id - COMPACT_EVERY)

    writer = counts.writeStream.outputMode("update").foreachBatch(update)
    return _finish([_start(writer, f"{folders.checkpoint}/counts", continuous)], continuous)


# -- per-batch logic over raw rows --------------------------------------------

HOURLY_SCHEMA = "ip string, hour_start timestamp, hits bigint"
# As stored.  Spark's Parquet files hold the least and the greatest number of a column, by which readers skip rows, but not those of timestamps.
STORED_HOURS_SCHEMA = f"{HOURLY_SCHEMA}, start_second bigint"
CLOCK_SCHEMA = "max_arrived_at timestamp"


def run_hourly_ip_hits(lines: DataFrame, folders: StreamFolders, lateness_hours: int = LATENESS_HOURS, continuous: bool = False) -> list[StreamingQuery]:
    """Hits per (ip, event hour) from on-time lines; late lines go to a side table.

    A line is on time when it arrived no later than its hour's end plus the
    allowed lateness, a rule of the row alone, so the result does not depend
    on how rows fall into batches.  The arrival clock (largest arrival time
    seen) is logged per batch; an hour is final once the clock has passed its
    end plus the allowed lateness, and the batch that moves the clock past it
    writes the hour's final counts to the ``final`` log.  Finality assumes
    files are delivered in arrival order.
    """
    spark = lines.sparkSession
    hits_log = BatchLog(spark, f"{folders.store}/hits")
    late_log = BatchLog(spark, f"{folders.store}/late")
    clock_log = BatchLog(spark, f"{folders.store}/clock")
    final_log = BatchLog(spark, f"{folders.store}/final")
    window = F.make_dt_interval(F.lit(0), F.lit(1 + lateness_hours))
    start_second = F.unix_seconds("hour_start")

    def update(batch: DataFrame, batch_id: int) -> None:
        # Parsed once for all logs, and kept without the text; the clock also needs the lines without a time.
        parsed = event_hours_of(batch, timed_only=False).select("file_name", "line_no", "arrived_at", "status", "ip", "event_time", "hour_start").persist()
        try:
            hours = extract.well_formed(parsed).where("event_time is not null")
            on_time = hours.where(~is_late(lateness_hours))
            hits_log.write(agg.count_by(on_time, ["ip", "hour_start"], alias="hits").withColumn("start_second", start_second), batch_id)
            late = hours.where(is_late(lateness_hours)).select("file_name", "line_no", "ip", "event_time", "arrived_at")
            late_log.write(late, batch_id)
            clock_log.write(parsed.agg(F.max("arrived_at").alias("max_arrived_at")), batch_id)
            if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
                # In order of the hours, so that closing one reads little of the snapshot.
                by_hour = lambda frame: add_view(frame, ["ip", "hour_start"], "hits").orderBy("hour_start", "ip").withColumn("start_second", start_second)
                hits_log.compact(by_hour, HOURLY_SCHEMA, batch_id)
                clock_log.compact(lambda frame: frame.agg(F.max("max_arrived_at").alias("max_arrived_at")), CLOCK_SCHEMA, batch_id)
            before, now = (clock_log.read(CLOCK_SCHEMA, up_to=i).agg(F.unix_micros(F.max("max_arrived_at"))).first()[0] for i in (batch_id - 1, batch_id))
            closing = F.col("hour_start") < F.timestamp_micros(F.lit(now).cast("bigint")) - window
            if before is not None:
                closing &= F.col("hour_start") >= F.timestamp_micros(F.lit(before)) - window
                # The same bound, for the reader to skip hours closed before; rows stored without this column are all read.
                closing &= F.col("start_second").isNull() | (F.col("start_second") >= before // 1_000_000 - 3600 * (1 + lateness_hours))
            hits = hits_log.read(STORED_HOURS_SCHEMA, up_to=batch_id).where(closing)
            final_log.write(add_view(hits, ["ip", "hour_start"], "hits"), batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(update)
    return _finish([_start(writer, f"{folders.checkpoint}/hits", continuous)], continuous)


def hourly_hits_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    log = BatchLog(spark, f"{folders.store}/hits").read(HOURLY_SCHEMA)
    return add_view(log, ["ip", "hour_start"], "hits")


def closed_hours(spark: SparkSession, folders: StreamFolders, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Hourly hits of the hours that can no longer change."""
    clock = BatchLog(spark, f"{folders.store}/clock").read(CLOCK_SCHEMA).select(F.max("max_arrived_at")).scalar()
    end = F.col("hour_start") + F.make_dt_interval(F.lit(0), F.lit(1 + lateness_hours))
    return hourly_hits_table(spark, folders).where(end < clock)


PAYER_STATE_SCHEMA = "payment int, arrived_at timestamp, file_name string, line_no bigint, user_id string"


def run_top_payments(lines: DataFrame, folders: StreamFolders, k: int = TOP_PAYMENTS_K, continuous: bool = False) -> list[StreamingQuery]:
    """Keep the payer rows of the ``k`` largest distinct payments seen so far.

    Values only enter the top k and never come back once pushed out, so each
    batch adds just its own rows of the current top values; rows pushed out
    later go when the log is folded.  Malformed lines go to a quarantine log.
    """
    spark = lines.sparkSession
    state_log = BatchLog(spark, f"{folders.store}/state")
    quarantine_log = BatchLog(spark, f"{folders.store}/quarantine")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parsed = extract.parse_payments(batch)
            quarantine_log.write(extract.malformed_rows(parsed, "payment_lines"), batch_id)
            fresh = extract.well_formed(parsed).select("payment", "arrived_at", "file_name", "line_no", "user_id")
            known = state_log.read(PAYER_STATE_SCHEMA, up_to=batch_id - 1).select("payment")
            values = known.union(fresh.select("payment")).distinct().orderBy(F.desc("payment")).limit(k)
            state_log.write(fresh.join(F.broadcast(values), "payment", "left_semi"), batch_id)  # k values at most
            if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
                state_log.compact(lambda frame: rank.top_k_distinct(frame.drop("batch_id"), "payment", k), PAYER_STATE_SCHEMA, batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(update)
    return _finish([_start(writer, f"{folders.checkpoint}/state", continuous)], continuous)


def top_payments_table(spark: SparkSession, folders: StreamFolders, k: int = TOP_PAYMENTS_K) -> DataFrame:
    state = rank.top_k_distinct(BatchLog(spark, f"{folders.store}/state").read(PAYER_STATE_SCHEMA).drop("batch_id"), "payment", k)
    return payers_by_payment_of(state).orderBy(F.desc("payment"))


# -- (spark, tables_dir) entry points -----------------------------------------

def _folders(spark: SparkSession, purpose: str) -> StreamFolders:
    return StreamFolders.under(fresh_work_dir(spark, purpose))


def word_count_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream prose lines into continuously updated word counts; return the final table."""
    folders = _folders(spark, "word-count-stream")
    run_word_count(stream_line_table(spark, tables_dir, "prose_lines"), folders)
    return keyed_counts_table(spark, folders, ["word"], "word string, cnt bigint").orderBy("word")


def query_count_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = _folders(spark, "query-count-stream")
    run_query_count(stream_line_table(spark, tables_dir, "search_log"), folders)
    return keyed_counts_table(spark, folders, ["query"], "query string, cnt bigint").orderBy("query")


def ip_count_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = _folders(spark, "ip-count-stream")
    run_ip_count(stream_line_table(spark, tables_dir, "access_log"), folders)
    return keyed_counts_table(spark, folders, ["ip"], "ip string, cnt bigint").orderBy("ip")


def hourly_ip_hits_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = _folders(spark, "hourly-hits-stream")
    run_hourly_ip_hits(stream_line_table(spark, tables_dir, "access_log"), folders)
    return hourly_hits_table(spark, folders)


def top_queries_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = _folders(spark, "top-queries-stream")
    run_top_queries(stream_line_table(spark, tables_dir, "search_log"), folders)
    top = BatchLog(spark, f"{folders.store}/top").latest("query string, cnt bigint")
    return rank.sort_by_measure(top, "cnt", descending=True, tiebreak=["query"])


def top_payments_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = _folders(spark, "top-payments-stream")
    run_top_payments(stream_line_table(spark, tables_dir, "payment_lines"), folders)
    return top_payments_table(spark, folders)


__all__ = [
    "LINE_SCHEMA",
    "StreamFolders",
    "closed_hours",
    "hourly_ip_hits_streaming",
    "ip_count_streaming",
    "query_count_streaming",
    "run_hourly_ip_hits",
    "run_ip_count",
    "run_query_count",
    "run_top_payments",
    "run_top_queries",
    "run_word_count",
    "top_payments_streaming",
    "top_queries_streaming",
    "word_count_streaming",
]
