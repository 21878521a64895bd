"""What search users ask, and what they ask next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import field, path_segment, split_fields
from linetally.operators.sessions import number_by_session
from linetally.plans.access import dedupe_lines_of
from linetally.plans.search import TABLE, queries_of
from linetally.sources.lines import INPUT_ORDER, read_named_table

# A search counts as following another one if at most this much lies between.
FOLLOW_UP_SECONDS = 1800
# A longer pause between two searches of a user starts a new session.
SESSION_PAUSE_MINUTES = 30


def queries_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines and distinct queries of every user.

    Lines are counted per user and query first, so a very active user is
    spread over many tasks.
    """
    lines = queries_of(read_named_table(spark, tables_dir, TABLE))
    users = lines.select(field(split_fields("line", "\t"), 1).alias("user_id"), "query")
    per_query = users.groupBy("user_id", "query").agg(F.count(F.lit(1)).alias("n"))
    return per_query.groupBy("user_id").agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_queries"))


def timed_searches_of(lines: DataFrame) -> DataFrame:
    """Well-formed searches with user, query and ``second``, the time since 1970 by the date in the file path and the line's time of day."""
    fields = split_fields("line", "\t")
    clock = F.when(field(fields, 0).rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), field(fields, 0))
    day = F.try_to_date(path_segment("file_name", 1), "yyyy-MM-dd")
    second = F.unix_date(day).cast("bigint") * 86400 + sum(
        F.substring(clock, at, 2).cast("bigint") * size for at, size in ((1, 3600), (4, 60), (7, 1)))
    searches = queries_of(lines).select(field(fields, 1).alias("user"), "query", second.alias("second"), *INPUT_ORDER)
    return searches.where(F.col("second").isNotNull())


def follow_ups_of(lines: DataFrame, within_seconds: int = FOLLOW_UP_SECONDS) -> DataFrame:
    """(query, next_query, cnt, users) of searches that a user replaced by another one in time.

    A user's searches are ordered within stretches of ``within_seconds``; the
    last one of a stretch can only be followed in time by the first one of the
    next, which a join finds.  So the busiest user is spread over as many
    tasks as there are stretches.
    """
    searches = timed_searches_of(lines)
    searches = searches.withColumn("stretch", F.floor(F.col("second") / within_seconds))

    moment = F.struct("second", *INPUT_ORDER)
    order = Window.partitionBy("user", "stretch").orderBy("second", *INPUT_ORDER)
    following = F.lead(F.struct("second", "query")).over(order)
    ordered = searches.select("user", "stretch", "second", "query", following.alias("next"))
    inside = ordered.where(F.col("next").isNotNull())
    firsts = searches.groupBy("user", F.col("stretch") - 1).agg(F.min_by(F.struct("second", "query"), moment).alias("next"))
    firsts = firsts.toDF("user", "stretch", "next")
    across = ordered.where(F.col("next").isNull()).drop("next").join(firsts, ["user", "stretch"]).select(*inside.columns)

    found = inside.unionByName(across).where(
        (F.col("next.query") != F.col("query")) & (F.col("next.second") - F.col("second") <= within_seconds))
    per_user = found.groupBy("query", F.col("next.query").alias("next_query"), "user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("query", "next_query").agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("users"))


def query_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What users search next after each query, every delivered line counted once."""
    return follow_ups_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE)))


def search_sessions_of(lines: DataFrame, pause_minutes: int = SESSION_PAUSE_MINUTES) -> DataFrame:
    """One row per user and session: its first and last search time, searches and distinct queries.

    Searches are counted per query first, so an endless session is spread over many tasks.
    """
    searches = timed_searches_of(lines).withColumn("time", F.timestamp_seconds("second"))
    numbered = number_by_session(searches, "user", "time", INPUT_ORDER, pause_minutes)
    per_query = numbered.groupBy("user", "session", "query").agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n"))
    return per_query.groupBy(F.col("user").alias("user_id"), "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("searches"), F.count(F.lit(1)).alias("n_queries")).drop("session")


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many searches and different queries people need per visit, every delivered line counted once."""
    return search_sessions_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE)))
