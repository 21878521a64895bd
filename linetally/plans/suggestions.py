"""What the search box can offer: completions, and whether the prose has an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import upper_tokens
from linetally.operators import extract
from linetally.operators.overlap import groups_with_all
from linetally.plans.access import dedupe_lines_of
from linetally.plans.search import TABLE, query_counts_of
from linetally.session import checkpoint_root
from linetally.sources.lines import read_named_table

COMPLETIONS_K = 10
# Longest typed text that is completed.
TYPED_CHARS = 20


def completions_of(counts: DataFrame, k: int = COMPLETIONS_K, typed_chars: int = TYPED_CHARS) -> DataFrame:
    """(typed, query, cnt, position): the ``k`` most frequent queries that begin with each typed text.

    ``row_number() <= k`` is applied in every task before the shuffle, so a
    first letter that a third of all queries share reaches its task as few rows.
    """
    lengths = F.sequence(F.lit(1), F.least(F.length("query"), F.lit(typed_chars)))
    typed = counts.where("query <> ''").select(F.explode(F.transform(lengths, lambda n: F.substring("query", F.lit(1), n))).alias("typed"), "query", "cnt")
    order = Window.partitionBy("typed").orderBy(F.desc("cnt"), "query")
    return typed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def _query_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query_counts_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE)))


def query_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completions for each text of up to 20 characters typed into the search box."""
    return completions_of(_query_counts(spark, tables_dir))


def matching_files_of(counts: DataFrame, prose: DataFrame) -> DataFrame:
    """(query, cnt, files): how many prose files hold all words of each query.

    Queries of the same words are looked up together.
    """
    checkpoint_root(counts.sparkSession)
    queries = counts.select("query", "cnt", F.array_sort(F.array_distinct(upper_tokens("query"))).alias("items")).where(F.size("items") > 0)
    queries = queries.checkpoint(eager=True)
    wanted = queries.select("items").distinct().select("items", F.monotonically_increasing_id().alias("set")).checkpoint(eager=True)
    found = groups_with_all(extract.upper_words(prose, keep=("file_name",)), "file_name", "word", wanted)
    files = wanted.join(found, "set").select("items", F.col("groups").alias("files"))
    return queries.join(files, "items", "left").select("query", "cnt", F.coalesce("files", F.lit(0)).alias("files"))


def matching_files_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches that the prose can answer, and those that it can't."""
    return matching_files_of(_query_counts(spark, tables_dir), read_named_table(spark, tables_dir, "prose_lines"))
