"""Visits over time and the paths that visitors take through the site.

A visit is an address's requests without a pause of more than 30 minutes.  An
address may send a large share of all requests in one endless visit, so its
requests are numbered hour by hour and compared in stretches of equal length,
never all in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators import extract
from linetally.operators.sessions import number_by_session
from linetally.operators.stats import running_total
from linetally.plans.access import TABLE, dedupe_lines_of
from linetally.plans.requests import VISIT_PAUSE_MINUTES, visits_of
from linetally.session import checkpoint_root
from linetally.sources.lines import INPUT_ORDER, read_named_table

MINUTES_PER_DAY = 1440
LONGEST_PATH = 5
# A path is common if one visit in this many takes it.
VISITS_PER_PATH = 1000
# Requests of one address that are lined up in one task.
STRETCH = 1000
# Largest number of common paths that is sent to every task.
BROADCAST_PATHS_LIMIT = 100_000


def open_visits_of(visits: DataFrame) -> DataFrame:
    """(minute_start, visits) for each minute in which a visit is open, from (session_start, session_end).

    Visits are turned into changes per minute, and the running total of these
    is carried from day to day, so a day's minutes are added up on their own.
    """
    minute = lambda name: F.floor(F.unix_seconds(name) / 60)
    change = F.explode(F.array(F.struct(minute("session_start").alias("minute"), F.lit(1).alias("change")),
                               F.struct((minute("session_end") + 1).alias("minute"), F.lit(-1).alias("change"))))
    changes = visits.select(change.alias("c")).groupBy("c.minute").agg(F.sum("c.change").alias("change"))
    # Every day begins with a row of its own, from which open visits of earlier days are carried on.
    day = F.floor(F.col("minute") / MINUTES_PER_DAY)
    days = changes.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    changes = changes.union(days.select(F.col("day") * MINUTES_PER_DAY, F.lit(0).cast("bigint"))).groupBy("minute").agg(F.sum("change").alias("change"))
    totals = running_total(changes, "minute", "change", day).select("minute", day.alias("day"), (F.col("before") + F.col("change")).alias("visits"))
    until = F.coalesce(F.lead("minute").over(Window.partitionBy("day").orderBy("minute")), (F.col("day") + 1) * MINUTES_PER_DAY)
    spans = totals.withColumn("until", until).where("visits > 0")
    minutes = spans.select("visits", F.explode(F.sequence("minute", F.col("until") - 1)).alias("minute"))
    return minutes.select(F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "visits")


def concurrent_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits open in each minute, from the times inside the access log."""
    return open_visits_of(visits_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE))))


def page_sequences_of(lines: DataFrame, longest: int = LONGEST_PATH, pause_minutes: int = VISIT_PAUSE_MINUTES) -> DataFrame:
    """(ip, visit, opens, whole, starts, pages): the pages of each visit in order, cut into stretches where it is very long.

    ``opens`` marks the first stretch of a visit and ``whole`` one that is all
    of it.  Paths start at the first ``starts`` pages; those after them belong
    to the next stretch and are there so that no path is cut.
    """
    requests = extract.well_formed(extract.parse_requests(lines)).select("ip", "event_time", *INPUT_ORDER, F.substring_index("target", "?", 1).alias("page"))
    numbered = number_by_session(requests, "ip", "event_time", INPUT_ORDER, pause_minutes).select("ip", "n", "page", F.col("session").alias("visit"))
    stretch = F.floor(F.col("n") / STRETCH)
    also_before = F.when(F.col("n") % STRETCH < longest - 1, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))
    rows = numbered.select("*", F.explode(also_before).alias("stretch"))
    stretches = rows.groupBy("ip", "visit", "stretch").agg(
        F.count_if(F.col("stretch") == stretch).cast("int").alias("starts"), F.sort_array(F.collect_list(F.struct("n", "page"))).alias("steps")).where("starts > 0")
    opens = F.floor(F.col("visit") / STRETCH) == F.col("stretch")
    return stretches.select("ip", "visit", opens.alias("opens"), (opens & (F.col("starts") == F.size("steps"))).alias("whole"), "starts", F.col("steps.page").alias("pages"))


def common_paths_of(lines: DataFrame, visits_per_path: int = VISITS_PER_PATH, longest: int = LONGEST_PATH) -> DataFrame:
    """(path, visits) of two to ``longest`` pages in a row that one visit in ``visits_per_path`` holds.

    Paths are counted by length.  A path can only be common if both paths
    without its first and without its last page are, so each round drops the
    others before it counts.  A visit's paths are made distinct where it lies;
    only those of visits in several stretches are compared between tasks.
    """
    checkpoint_root(lines.sparkSession)
    sequences = page_sequences_of(lines, longest).checkpoint(eager=True)
    all_visits = sequences.where("opens").count()
    found = []
    for length in range(2, longest + 1):
        starts = F.sequence(F.lit(1), F.least("starts", F.size("pages") - (length - 1)))
        paths = F.array_distinct(F.transform(starts, lambda start: F.array_join(F.slice("pages", start, length), " ")))
        taken = sequences.where(F.size("pages") >= length).select("ip", "visit", "whole", F.explode(paths).alias("path"))
        if found:
            common = found[-1].select(F.col("path").alias("part"))
            common = F.broadcast(common) if common.count() <= BROADCAST_PATHS_LIMIT else common
            for pages in (length - 1, 1 - length):  # without the last page, without the first
                taken = taken.withColumn("part", F.substring_index("path", " ", pages)).join(common, "part", "left_semi").drop("part")
        once = taken.where("whole").select("path").union(taken.where("not whole").distinct().select("path"))
        counts = once.groupBy("path").agg(F.count(F.lit(1)).alias("visits"))
        found.append(counts.where(F.col("visits") * visits_per_path >= all_visits).checkpoint(eager=True))
    return reduce(DataFrame.union, found)


def common_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths of two to five pages that visitors often take."""
    return common_paths_of(dedupe_lines_of(read_named_table(spark, tables_dir, TABLE)))
