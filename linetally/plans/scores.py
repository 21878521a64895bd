"""Scores: for each distinct score the name of its last line, and extreme scores.

Blank lines are skipped; a score line is ``name SP int`` with the remainder
after the first space taken untrimmed.  "Last" follows input order
(arrived_at, file_name, line_no), never the order rows happen to be read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import aggregate as agg
from linetally.operators import extract, rank
from linetally.sources.lines import INPUT_ORDER, read_named_table

TABLE = "score_lines"
EXTREME_K = 10


def scores_of(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    return extract.well_formed(extract.parse_scores(lines), on_error)


def last_names_of(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(name, score): the name on the last line of each distinct score."""
    return agg.last_by(scores_of(lines, on_error), "score", "name", INPUT_ORDER).select("name", "score")


def extreme_scores_of(lines: DataFrame, k: int = EXTREME_K, largest: bool = False, on_error: str = "drop") -> DataFrame:
    """The ``k`` smallest (or largest) distinct scores with their last names, highest first.

    After the per-score reduction each score is one row, so a per-task top-k
    followed by a final merge selects them.
    """
    last = last_names_of(lines, on_error)
    picked = rank.top_rows(last, k, F.desc("score") if largest else F.asc("score"))
    return picked.orderBy(F.desc("score"))


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, TABLE)


def extreme_scores(spark: SparkSession, tables_dir: str, k: int = EXTREME_K) -> DataFrame:
    """The ``k`` smallest distinct scores, each with the last name seen, highest first."""
    return extreme_scores_of(_scores(spark, tables_dir), k, largest=False)


def top_scores(spark: SparkSession, tables_dir: str, k: int = EXTREME_K) -> DataFrame:
    """The ``k`` largest distinct scores, each with the last name seen, highest first."""
    return extreme_scores_of(_scores(spark, tables_dir), k, largest=True)


def last_name_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct score with the name of its last line, ascending."""
    return last_names_of(_scores(spark, tables_dir)).orderBy("score")


def extract_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed score lines as name and 32-bit score."""
    return scores_of(_scores(spark, tables_dir)).select("file_name", "line_no", "arrived_at", "name", "score")
