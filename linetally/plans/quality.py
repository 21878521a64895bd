"""Input quality: malformed-line counts, the quarantine and redelivered files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import extract
from linetally.sources.lines import read_named_table

# The parsed line tables and the parser that decides which lines are malformed.
PARSERS = {
    "search_log": extract.parse_queries,
    "pair_lines": extract.parse_pairs,
    "payment_lines": extract.parse_payments,
    "score_lines": extract.parse_scores,
    "hit_counts": extract.parse_saved_counts,
}

# Tables whose files may be delivered more than once.
REDELIVERY_TABLES = ("access_log", "search_log", "payment_lines")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def status_counts_of(parsed: DataFrame, table_name: str) -> DataFrame:
    """One row of line counts by status for a parsed table."""
    status = F.col("status")

    def count_if(value: str):
        return F.count(F.when(status == value, F.lit(1))).alias(
            {"null": "null_lines", "skipped": "skipped", "malformed": "malformed", "good": "good"}[value]
        )

    return parsed.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("total"),
        count_if(extract.NULL_LINE),
        count_if(extract.SKIPPED),
        count_if(extract.MALFORMED),
        count_if(extract.GOOD),
    )


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed table: total, NULL, skipped, malformed and good lines."""
    reports = [
        status_counts_of(parse(read_named_table(spark, tables_dir, name)), name)
        for name, parse in PARSERS.items()
    ]
    return _union(reports).orderBy("table_name")


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line of the parsed tables, with its table and position."""
    return _union([
        extract.malformed_rows(parse(read_named_table(spark, tables_dir, name)), name)
        for name, parse in PARSERS.items()
    ])


def redelivered_files_of(lines: DataFrame, table_name: str) -> DataFrame:
    """Files with some line delivered more than once: copies and distinct lines."""
    per_line = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_line.groupBy("file_name").agg(
        F.max("_copies").alias("copies"), F.count(F.lit(1)).alias("lines")
    )
    return per_file.where(F.col("copies") > 1).select(F.lit(table_name).alias("table_name"), "file_name", "copies", "lines")


def redelivered_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, per log table."""
    return _union([
        redelivered_files_of(read_named_table(spark, tables_dir, name), name) for name in REDELIVERY_TABLES
    ]).orderBy("table_name", "file_name")
