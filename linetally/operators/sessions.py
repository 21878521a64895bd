"""Rows in sequence, cut into sessions where a key pauses for too long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import fresh_work_dir


def number_by_session(rows: DataFrame, key: str, time: str, tiebreak: Sequence[str], pause_minutes: int) -> DataFrame:
    """Add ``n``, a row's place among those of its key by time, and ``session``, the place of its session's first row.

    A session goes on while each row comes at most ``pause_minutes`` after the
    one before.  A key may hold a large share of all rows in one endless
    session, so each hour is numbered on its own; what earlier hours hold comes
    from one row per key and hour.  The rows are read three times and therefore
    stored first, so that whatever made them, such as parsing, is done once.
    """
    rows = rows.withColumn("_hour", F.floor(F.unix_seconds(time) / 3600))
    folder = fresh_work_dir(rows.sparkSession, "session-rows")
    rows.write.option("compression", "zstd").parquet(folder)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(key, "_hour").agg(F.count(F.lit(1)).alias("_size"), F.max(time).alias("_last"))
    hours = hours.select(key, "_hour", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"), F.max("_last").over(earlier).alias("_last_before"))
    inside = Window.partitionBy(key, "_hour").orderBy(time, *tiebreak)
    placed = rows.withColumn("_at", F.row_number().over(inside)).withColumn("_previous", F.lag(time).over(inside)).join(hours, [key, "_hour"])
    follows = F.col(time) <= F.coalesce("_previous", "_last_before") + F.make_dt_interval(mins=F.lit(pause_minutes))
    placed = placed.withColumn("n", F.col("_before") + F.col("_at"))
    placed = placed.withColumn("_start", F.when(~F.coalesce(follows, F.lit(False)), F.col("n"))).drop("_at", "_previous", "_before", "_last_before")

    starts = placed.groupBy(key, "_hour").agg(F.max("_start").alias("_start"))
    starts = starts.select(key, "_hour", F.max("_start").over(earlier).alias("_start_before"))
    so_far = F.max("_start").over(Window.partitionBy(key, "_hour").orderBy("n"))
    found = placed.withColumn("_so_far", so_far).join(starts, [key, "_hour"]).withColumn("session", F.coalesce("_so_far", "_start_before"))
    return found.drop("_hour", "_start", "_so_far", "_start_before")
