"""Integer pairs: parsing, distinct sorted pairs and per-pair statistics.

Order is true signed 64-bit order (0 precedes 4294967296).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import aggregate as agg
from linetally.operators import extract, rank
from linetally.sources.lines import read_named_table

TABLE = "pair_lines"


def pairs_of(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    return extract.well_formed(extract.parse_pairs(lines), on_error)


def sorted_distinct_pairs_of(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    return rank.secondary_sort(agg.distinct_rows(pairs_of(lines, on_error), ["k1", "k2"]), "k1", "k2")


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, TABLE)


def sorted_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pair once, by first then second number."""
    return sorted_distinct_pairs_of(_pairs(spark, tables_dir))


def sorted_pairs_with_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed pair, duplicates kept, by first then second number."""
    return rank.secondary_sort(pairs_of(_pairs(spark, tables_dir)).select("k1", "k2"), "k1", "k2")


def extract_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed pair lines as two 64-bit columns."""
    return pairs_of(_pairs(spark, tables_dir)).select("file_name", "line_no", "k1", "k2")


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many well-formed lines give each distinct pair."""
    return agg.count_by(pairs_of(_pairs(spark, tables_dir)), ["k1", "k2"]).orderBy("k1", "k2")


def second_keys_per_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each first number, its distinct second numbers in ascending order."""
    distinct = agg.distinct_rows(pairs_of(_pairs(spark, tables_dir)), ["k1", "k2"])
    lists = agg.collect_sorted(distinct, "k1", "k2", agg.log_bucket("k2"), alias="k2s")
    return lists.select("k1", F.size("k2s").cast("bigint").alias("n"), "k2s").orderBy("k1")
