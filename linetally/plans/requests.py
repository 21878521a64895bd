"""Requests, pages, status codes and visits of the web access log.

A request line reads ``IP IDENT USER [TIME] "METHOD TARGET PROTOCOL" STATUS
BYTES "REFERER" "AGENT"`` with one space between parts.  Lines of files that
were delivered twice count once unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.clock import clf_event_time, hour_start
from linetally.functions.text import path_segment
from linetally.operators import aggregate as agg
from linetally.operators import extract
from linetally.plans.access import BUSIEST_K, TABLE, dedupe_lines_of, event_hours_of, ips_of
from linetally.session import fresh_work_dir
from linetally.sources.lines import read_named_table
from linetally.sources.sinks import publish

REQUEST_COLUMNS = ["file_name", "line_no", "ip", "event_time", "method", "target", "status", "bytes", "referer", "agent"]
# A longer pause between two requests of an address starts a new visit.
VISIT_PAUSE_MINUTES = 30


def requests_of(lines: DataFrame) -> DataFrame:
    """The well-formed lines as typed requests."""
    good = extract.well_formed(extract.parse_requests(lines))
    return good.drop("status").withColumnRenamed("http_status", "status").select(*REQUEST_COLUMNS)


def write_requests(lines: DataFrame, output: str) -> str:
    """Write ``output/requests`` and ``output/malformed``, each delivered line in one of them.

    Both appear together, by one rename, so a stopped run leaves nothing and a
    rerun loads every line once.
    """
    once = dedupe_lines_of(lines)

    def write(staging: str) -> None:
        requests_of(once).write.parquet(f"{staging}/requests")
        extract.malformed_rows(extract.parse_requests(once), TABLE).write.parquet(f"{staging}/malformed")

    return publish(lines.sparkSession, output, write)


def access_requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the access log into a new request table, malformed lines beside it, and read the requests."""
    folder = write_requests(read_named_table(spark, tables_dir, TABLE), fresh_work_dir(spark, "access-requests"))
    return spark.read.parquet(f"{folder}/requests")


def page_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, distinct visitors, failed requests and bytes of every page (the target before its first ?).

    Requests are summed per page and address first, so a page that everybody
    asks for reaches no task row by row.
    """
    requests = requests_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE)))
    requests = requests.withColumn("page", F.substring_index("target", "?", 1))
    by_visitor = requests.groupBy("page", "ip").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("status").between(400, 599)).alias("errors"), F.sum("bytes").alias("bytes_sent"))
    return by_visitor.groupBy("page").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("visitors"), F.sum("errors").alias("errors"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes_sent"))


def http_status(line: Column) -> Column:
    """The three digits behind the first quoted text of a line; NULL where there are none."""
    return F.regexp_extract(line, r'\A[^"]*"[^"]*" ([0-9]{3})(?: |\z)', 1).try_cast("int")


def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per event hour and HTTP status; repeated deliveries count each time."""
    hours = event_hours_of(read_named_table(spark, tables_dir, TABLE)).select("hour_start", http_status(F.col("line")).alias("code"))
    counts = agg.count_by(hours.where(F.col("code").isNotNull()), ["hour_start", "code"], alias="hits")
    return counts.select("hour_start", F.col("code").alias("status"), "hits")


def busiest_ips_by_day(spark: SparkSession, tables_dir: str, k: int = BUSIEST_K) -> DataFrame:
    """The ``k`` busiest addresses of each log day, the day taken from the file path, ties at the cut kept.

    ``rank() <= k`` is applied in every task before the shuffle, so a day
    sends few addresses to the task that ranks it.
    """
    day = F.try_to_date(path_segment("file_name", 1), "yyyy-MM-dd")
    days = ips_of(read_named_table(spark, tables_dir, TABLE)).select(day.alias("day"), "ip").where(F.col("day").isNotNull())
    counts = agg.count_by(days, ["day", "ip"])
    ranked = counts.withColumn("place", F.rank().over(Window.partitionBy("day").orderBy(F.desc("cnt"))))
    return ranked.where(F.col("place") <= k).drop("place").orderBy("day", F.desc("cnt"), "ip")


def _joined_visits(visits: DataFrame, within: list[str], pause_minutes: int) -> DataFrame:
    """Join visits of one group that follow each other after at most the pause."""
    order = Window.partitionBy(*within).orderBy("session_start")
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    starts = F.coalesce(F.col("session_start") > F.lag("session_end").over(order) + pause, F.lit(True))
    numbered = visits.withColumn("_starts", starts.cast("int")).withColumn("_visit", F.sum("_starts").over(order))
    return numbered.groupBy(*within, "_visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("hits").alias("hits")).drop("_visit")


def visits_of(lines: DataFrame, pause_minutes: int = VISIT_PAUSE_MINUTES) -> DataFrame:
    """One row per visit of an address: session_start, session_end and hits.

    An address's requests are counted per second, joined within each hour, and
    the few visits of an hour are then joined over time, so the busiest address
    is spread over as many tasks as the log has hours.
    """
    timed = ips_of(lines).select("ip", clf_event_time("line").alias("session_start")).where(F.col("session_start").isNotNull())
    moments = agg.count_by(timed, ["ip", "session_start"], alias="hits").withColumn("session_end", F.col("session_start"))
    hourly = _joined_visits(moments.withColumn("_hour", hour_start("session_start")), ["ip", "_hour"], pause_minutes).drop("_hour")
    return _joined_visits(hourly, ["ip"], pause_minutes).select("ip", "session_start", "session_end", "hits")


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits of every client address, from the times inside the lines."""
    return visits_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE)))
