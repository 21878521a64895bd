"""Where the site's traffic comes from, and when it is unusual."""

from __future__ import annotations

import ipaddress
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linetally.functions.text import path_segment
from linetally.operators import aggregate as agg
from linetally.plans.access import TABLE, dedupe_lines_of, event_hours_of, ip_counts_of, ips_of
from linetally.session import checkpoint_root
from linetally.sources.lines import read_named_table

# Hexadecimal digits of the block sizes, from single addresses upwards.
IPV4_DIGITS = (8, 6, 4, 2)
IPV6_DIGITS = (32, 16, 12, 8)
# A block is busy if one line in this many comes from it.
LINES_PER_BLOCK = 200


def _digits(text: str) -> str | None:
    try:
        return None if "%" in text else ipaddress.ip_address(text).packed.hex()
    except ValueError:
        return None


@F.pandas_udf(StringType())
def address_digits(texts: pd.Series) -> pd.Series:
    """The hexadecimal digits of an IPv4 (8) or IPv6 (32) address in any spelling; NULL for other texts."""
    return texts.map(_digits, na_action="ignore")


def _block_name(digits: Column) -> Column:
    """First address and prefix length of a block given by its leading digits and family."""
    full = F.rpad(digits, F.when(F.col("ipv4"), 8).otherwise(32), F.lit("0"))
    four = F.concat_ws(".", *(F.conv(F.substring(full, at, 2), 16, 10) for at in range(1, 9, 2)))
    six = F.concat_ws(":", *(F.substring(full, at, 4) for at in range(1, 33, 4)))
    return F.concat(F.when(F.col("ipv4"), four).otherwise(six), F.lit("/"), F.length(digits) * 4)


def busy_blocks_of(counts: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """(block, hits, own_hits) from a per-address count table (ip, cnt).

    Blocks grow from single addresses to /8 (IPv4) and /32 (IPv6).  A block is
    reported if the lines that no smaller reported block explains are one in
    ``lines_per_block`` of all lines with a valid address.  Each address is
    parsed once, and every size adds up the blocks of the size before it.
    """
    blocks = counts.select(address_digits("ip").alias("digits"), "cnt").where("digits is not null")
    blocks = blocks.groupBy("digits").agg(F.sum("cnt").alias("hits")).withColumn("own_hits", F.col("hits"))
    # Every size is reported from these rows, so the lines are read and the addresses parsed once.
    checkpoint_root(counts.sparkSession)
    blocks = blocks.withColumn("ipv4", F.length("digits") == IPV4_DIGITS[0]).checkpoint(eager=True)
    total = blocks.agg(F.sum("hits").alias("total"))  # one row
    reported = []
    for four, six in zip(IPV4_DIGITS, IPV6_DIGITS):
        prefix = F.substring("digits", F.lit(1), F.when(F.col("ipv4"), four).otherwise(six))
        blocks = blocks.groupBy("ipv4", prefix.alias("digits")).agg(F.sum("hits").alias("hits"), F.sum("own_hits").alias("own_hits"))
        sized = blocks.join(F.broadcast(total)).withColumn("busy", F.col("own_hits") * lines_per_block >= F.col("total"))
        reported.append(sized.where("busy").select(_block_name(F.col("digits")).alias("block"), "hits", "own_hits"))
        blocks = sized.select("ipv4", "digits", "hits", F.when(F.col("busy"), 0).otherwise(F.col("own_hits")).alias("own_hits"))
    return reduce(DataFrame.union, reported)


def busy_address_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address blocks that send much of the traffic, beyond what busy smaller blocks inside them explain."""
    return busy_blocks_of(ip_counts_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE))))


def unusual_hours_of(lines: DataFrame) -> DataFrame:
    """(hour_start, hits, expected) of hours with more than twice or less than half the usual hits.

    Usual is the median at that time of day over all days of the log, from the
    first to the last date in its file names; hours without lines count as 0.
    """
    hits = agg.count_by(event_hours_of(lines), "hour_start", alias="hits")
    day = F.try_to_date(path_segment("file_name", 1), "yyyy-MM-dd")
    days = lines.select(day.alias("day")).agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    hours = days.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    start = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400 + F.col("hour") * 3600)
    series = hours.select("hour", start.alias("hour_start")).join(hits, "hour_start", "left").fillna(0, ["hits"])
    usual = series.groupBy("hour").agg(F.median("hits").alias("expected"))
    return series.join(usual, "hour").where("hits > 2 * expected or 2 * hits < expected").select("hour_start", "hits", "expected")


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which the site had far more or far fewer hits than usual at that time of day."""
    return unusual_hours_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE)))


def new_ips_of(lines: DataFrame) -> DataFrame:
    """(day, ips, new_ips): the addresses of each log day, and how many of them no earlier day has.

    The day is the one in the file name, so the order of delivery plays no part.
    """
    day = F.try_to_date(path_segment("file_name", 1), "yyyy-MM-dd")
    days = ips_of(lines).select(day.alias("day"), "ip").where("day is not null")
    seen = days.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("ips"))
    first = days.groupBy("ip").agg(F.min("day").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("new_ips"))
    return seen.join(first, "day", "left").fillna(0, ["new_ips"])


def daily_new_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors of each log day are new."""
    return new_ips_of(read_named_table(spark, tables_dir, TABLE))
