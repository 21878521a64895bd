"""Spelling corrections for rare search queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.access import dedupe_lines_of
from linetally.plans.search import TABLE, query_counts_of
from linetally.sources.lines import read_named_table

# How many times as frequent as a query its correction must be.
MORE_FREQUENT = 10


def _without(text: Column, at: Column) -> Column:
    """The text without its character number ``at`` (from 1); the whole text for 0."""
    return F.when(at == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))


def _shortened(counts: DataFrame, name: str) -> DataFrame:
    """A hash of each query, and of the query without each of its characters."""
    query = F.col("query")
    at = counts.select("query", "cnt", F.explode(F.sequence(F.lit(0), F.length(query))).alias("at"))
    return at.select(
        F.xxhash64(_without(query, F.col("at"))).alias("key"), F.xxhash64("query").alias(name), F.col("cnt").alias(f"{name}_cnt"),
        F.col("at").alias(f"{name}_at"), F.substring(query, F.col("at"), F.lit(1)).alias(f"{name}_char"))


def _correctable(counts: DataFrame, frequent: DataFrame, more_frequent: int) -> DataFrame:
    """The queries with a frequent enough one that is at most one character longer or shorter.

    The table of lengths is small at any data size: texts of n different
    lengths have n * n / 2 characters.
    """
    near = F.explode(F.array(*[F.length("query") + by for by in (-1, 0, 1)]))
    lengths = frequent.select(near.alias("chars"), "cnt").groupBy("chars").agg(F.max("cnt").alias("most"))
    return counts.join(F.broadcast(lengths), (F.length("query") == F.col("chars")) & (F.col("most") >= F.col("cnt") * more_frequent), "left_semi")


def corrections_of(counts: DataFrame, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """(query, cnt, correction, correction_cnt) from a per-query count table.

    A correction is one typing error away: one character inserted, deleted or
    replaced, or two neighbours swapped.  Two such queries become equal when
    one character is left out of one or both, so an index of shortened queries
    finds them by an ordinary join; what it finds is compared in full.  The
    index takes time and space by the square of a query's length, so long
    queries that no frequent one comes near in length are left out first.  The
    most frequent correction wins, ties by the first in byte order.
    """
    counts = counts.where("query <> ''")
    frequent = counts.where(F.col("cnt") >= more_frequent)
    wrong = _shortened(_correctable(counts, frequent, more_frequent), "w")
    right = _shortened(frequent, "r")
    one_error = ("w <> r and r_cnt >= w_cnt * {0} and ((w_at = 0) <> (r_at = 0) or "
                 "w_at > 0 and r_at > 0 and (w_at = r_at or abs(w_at - r_at) = 1 and w_char = r_char))").format(more_frequent)
    found = wrong.join(right, "key").where(one_error).select("w", "r", "w_at", "r_at").distinct()
    texts = lambda key, query, cnt: counts.select(F.xxhash64("query").alias(key), F.col("query").alias(query), F.col("cnt").alias(cnt))
    found = found.join(texts("w", "query", "cnt"), "w").join(texts("r", "correction", "correction_cnt"), "r")
    found = found.where(_without(F.col("query"), F.col("w_at")) == _without(F.col("correction"), F.col("r_at")))
    best = found.groupBy("query", "cnt").agg(F.min(F.struct((-F.col("correction_cnt")).alias("rank"), "correction", "correction_cnt")).alias("best"))
    return best.select("query", "cnt", "best.correction", "best.correction_cnt")


def misspelled_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare queries that are one typing error away from a much more frequent one, each delivered line counted once."""
    return corrections_of(query_counts_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE))))
