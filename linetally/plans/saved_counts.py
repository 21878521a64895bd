"""Saved ``address<TAB>count`` tables from earlier runs: load, rank and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import aggregate as agg
from linetally.operators import extract, rank
from linetally.plans.access import ip_counts_of
from linetally.sources.lines import read_named_table

TABLE = "hit_counts"
ACCESS_TABLE = "access_log"


def saved_counts_of(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    return extract.well_formed(extract.parse_saved_counts(lines), on_error)


def merged_counts_of(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(ip, cnt): saved counts summed per address."""
    return agg.sum_by(saved_counts_of(lines, on_error).select("ip", "cnt"), "ip", "cnt")


def counts_with_history_of(access_lines: DataFrame, saved_lines: DataFrame) -> DataFrame:
    """(ip, cnt): fresh hits from access lines added to the saved counts."""
    fresh = ip_counts_of(access_lines)
    saved = saved_counts_of(saved_lines).select("ip", "cnt")
    return agg.sum_by(fresh.unionByName(saved), "ip", "cnt")


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, TABLE)


def extract_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed saved lines as a typed count table."""
    return saved_counts_of(_saved(spark, tables_dir)).select("file_name", "line_no", "ip", "cnt")


def rank_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed saved line, count first, by ascending count then address."""
    saved = saved_counts_of(_saved(spark, tables_dir)).select("cnt", "ip")
    return rank.sort_by_measure(saved, "cnt", tiebreak=["ip"])


def merge_count_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summed count per address over all saved files, in address byte order."""
    return merged_counts_of(_saved(spark, tables_dir)).orderBy("ip")


def ip_count_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved counts plus fresh access-log hits, one row per address."""
    access = read_named_table(spark, tables_dir, ACCESS_TABLE)
    return counts_with_history_of(access, _saved(spark, tables_dir)).orderBy("ip")
