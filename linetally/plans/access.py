"""Client-address statistics over the web access log.

The address is the unvalidated text before the first space (the whole line
when it has none); a blank line or a leading space gives the empty address,
which is counted.  One address can hold a large share of all lines: every
count is partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.clock import clf_event_time, hour_start, whole_seconds_between
from linetally.operators import aggregate as agg
from linetally.operators import extract, rank, stats
from linetally.session import checkpoint_root
from linetally.sources.lines import read_named_table

TABLE = "access_log"
# Largest number of file names shipped to every task as a broadcast.
BROADCAST_FILES_LIMIT = 1_000_000
BUSIEST_K = 10
HEAVY_HITTER_PHI = 0.01
HEAVY_HITTER_EPS = 0.001
# Allowed lateness after the end of an event hour.
LATENESS_HOURS = 2


def ips_of(lines: DataFrame) -> DataFrame:
    """Non-NULL lines with their ``ip`` column."""
    return extract.well_formed(extract.parse_ips(lines))


def ip_counts_of(lines: DataFrame) -> DataFrame:
    return agg.count_by(ips_of(lines).select("ip"), "ip")


def event_hours_of(lines: DataFrame, timed_only: bool = True) -> DataFrame:
    """Lines with ip, event_time and hour_start; lines without a valid time are left out.

    With ``timed_only=False`` those lines and NULL lines stay, with NULL times.
    """
    parsed = ips_of(lines) if timed_only else extract.parse_ips(lines)
    timed = parsed.withColumn("event_time", clf_event_time("line"))
    if timed_only:
        timed = timed.where(F.col("event_time").isNotNull())
    return timed.withColumn("hour_start", hour_start("event_time"))


def is_late(hours: int = LATENESS_HOURS):
    """A line is late when it arrived after its hour's end plus the allowed lateness."""
    return F.col("arrived_at") > F.col("hour_start") + F.make_dt_interval(F.lit(0), F.lit(1 + hours))


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, TABLE)


def ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per address, in address byte order."""
    return ip_counts_of(_access(spark, tables_dir)).orderBy("ip")


def ip_ranking_of(counts: DataFrame, descending: bool = False, k: int | None = None) -> DataFrame:
    """(cnt, ip) rows of a per-address count table by count, ties by address.

    The default lists every address by ascending hits; ``descending=True,
    k=10`` gives the ten busiest addresses.
    """
    ranked = counts.select("cnt", "ip")
    order = [F.desc("cnt") if descending else F.asc("cnt"), F.asc("ip")]
    return rank.top_rows(ranked, k, *order) if k is not None else ranked.orderBy(*order)


def ip_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address by ascending hits, count column first, ties by address."""
    return ip_ranking_of(ip_counts_of(_access(spark, tables_dir)))


def busiest_ips(spark: SparkSession, tables_dir: str, k: int = BUSIEST_K) -> DataFrame:
    """The ``k`` busiest addresses, most hits first, ties by address."""
    return ip_ranking_of(ip_counts_of(_access(spark, tables_dir)), descending=True, k=k)


def extract_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client address of every non-NULL line."""
    return ips_of(_access(spark, tables_dir)).select("file_name", "line_no", "arrived_at", "ip")


def distinct_ip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct addresses and of non-NULL lines."""
    counts = ip_counts_of(_access(spark, tables_dir))
    return counts.agg(F.count(F.lit(1)).alias("n_ips"), F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_lines"))


def approx_distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct addresses."""
    return stats.approx_distinct(ips_of(_access(spark, tables_dir)), "ip", alias="n_ips_est")


def approx_busiest_ips(spark: SparkSession, tables_dir: str, phi: float = HEAVY_HITTER_PHI,
                       eps: float = HEAVY_HITTER_EPS) -> DataFrame:
    """Addresses carrying at least ``phi`` of the lines, with count error below ``eps``."""
    ips = ips_of(_access(spark, tables_dir)).select("ip")
    return stats.frequent_items(ips, "ip", phi, eps).orderBy(F.desc("cnt_est"), "ip")


def ips_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct count: how many addresses have it and which, in byte order."""
    counts = ip_counts_of(_access(spark, tables_dir))
    # Addresses of one site share their first digits, so the sorted fragments need a longer prefix than words do.
    lists = agg.collect_sorted(counts, "cnt", "ip", agg.prefix_bucket("ip", 8), alias="ips")
    return lists.select("cnt", F.size("ips").cast("bigint").alias("n_ips"), "ips").orderBy(F.desc("cnt"))


def hourly_ip_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per address and event hour (from the time inside each line)."""
    hours = event_hours_of(_access(spark, tables_dir))
    return agg.count_by(hours, ["ip", "hour_start"], alias="hits")


def late_access_lines(spark: SparkSession, tables_dir: str, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Lines that arrived more than the allowed lateness after their event hour ended."""
    hours = event_hours_of(_access(spark, tables_dir))
    late = hours.where(is_late(lateness_hours))
    return late.select(
        "file_name", "line_no", "ip", "event_time", "arrived_at",
        whole_seconds_between("event_time", "arrived_at").alias("delay_seconds"),
    )


def dedupe_lines_of(lines: DataFrame) -> DataFrame:
    """One copy of each delivered line of a line table.

    Copies of a line share (file_name, line_no) and are identical in every
    column.  The names of redelivered files are found on the narrow key
    columns and stored; the short list goes to every task after a check of its
    size, lines of all other files pass straight through, and only the text of
    redelivered files is shuffled.
    """
    keys = ["file_name", "line_no"]
    checkpoint_root(lines.sparkSession)
    repeated = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    repeated = repeated.select("file_name").distinct().checkpoint(eager=True)
    if repeated.count() <= BROADCAST_FILES_LIMIT:
        repeated = F.broadcast(repeated)
    single = lines.join(repeated, "file_name", "left_anti")
    # Unlike dropDuplicates(), a plain aggregate is recognized as the same by Spark wherever the result is used again.
    others = [F.first(name).alias(name) for name in lines.columns if name not in keys]
    copies = lines.join(repeated, "file_name", "left_semi").groupBy(*keys).agg(*others)
    return single.unionByName(copies).select(*lines.columns)


def dedupe_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each delivered access-log line."""
    return dedupe_lines_of(_access(spark, tables_dir))
