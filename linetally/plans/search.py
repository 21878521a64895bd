"""Search-query statistics over the tab-separated search log.

A well-formed line has at least three tab fields once trailing tabs are
dropped; the query is the third field with every '[' and ']' removed, kept
exactly otherwise (case, inner and padding spaces all matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import path_segment
from linetally.operators import aggregate as agg
from linetally.operators import extract, rank, stats
from linetally.sources.lines import read_named_table

TABLE = "search_log"
TOP_QUERIES_K = 10
HEAVY_HITTER_PHI = 0.001
HEAVY_HITTER_EPS = 0.0001


def queries_of(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Well-formed lines of a search log with their ``query`` column."""
    return extract.well_formed(extract.parse_queries(lines), on_error)


def query_counts_of(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    return agg.count_by(queries_of(lines, on_error).select("query"), "query")


def _search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, TABLE)


def query_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each whole query, in query byte order."""
    return rank.sort_by_key(query_counts_of(_search(spark, tables_dir)), "query")


def extract_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per well-formed line with its query (malformed lines left for quarantine)."""
    return queries_of(_search(spark, tables_dir)).select("file_name", "line_no", "arrived_at", "query")


def top_queries(spark: SparkSession, tables_dir: str, k: int = TOP_QUERIES_K) -> DataFrame:
    """Queries whose count is among the ``k`` largest distinct counts (ties kept)."""
    counts = query_counts_of(_search(spark, tables_dir))
    return rank.sort_by_measure(rank.top_k_distinct(counts, "cnt", k), "cnt", descending=True, tiebreak=["query"])


def queries_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct count, all queries having it comma-joined in byte order."""
    counts = query_counts_of(_search(spark, tables_dir))
    return agg.concat_sorted(counts, "cnt", "query", alias="queries").select("queries", "cnt").orderBy(F.desc("cnt"))


def distinct_query_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct queries and of well-formed lines."""
    counts = query_counts_of(_search(spark, tables_dir))
    return counts.agg(F.count(F.lit(1)).alias("n_queries"), F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_lines"))


def daily_query_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query counts per log day, the day taken from the ``search/yyyy-mm-dd/`` path."""
    good = queries_of(_search(spark, tables_dir)).select(
        F.try_to_date(path_segment("file_name", 1), "yyyy-MM-dd").alias("day"), "query"
    )
    return agg.count_by(good, ["day", "query"]).orderBy("day", "query")


def approx_top_queries(spark: SparkSession, tables_dir: str, phi: float = HEAVY_HITTER_PHI,
                       eps: float = HEAVY_HITTER_EPS) -> DataFrame:
    """Queries carrying at least ``phi`` of the well-formed lines, with count error below ``eps``."""
    good = queries_of(_search(spark, tables_dir)).select("query")
    return stats.frequent_items(good, "query", phi, eps).orderBy(F.desc("cnt_est"), "query")
