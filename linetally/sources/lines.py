"""Line sources.

Every job works on a *line table*: one row per line of a delivered text file,

    file_name string, line_no bigint, arrived_at timestamp, line string

with input order ``(arrived_at, file_name, line_no)``.  Line tables come
either from stored tables (Parquet with those four columns) or straight from
text files, in which case the file path, its modification time and the line's
place in the file are derived on the scan.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.session import fresh_work_dir
from linetally.sources.sinks import is_folder, list_children

LINE_COLUMNS = ["file_name", "line_no", "arrived_at", "line"]
LINE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"
INPUT_ORDER = ["arrived_at", "file_name", "line_no"]

# Largest number of scan splits whose offsets are broadcast (about 100 bytes each).
BROADCAST_SPLITS_LIMIT = 2_000_000

# Micro-batches into which a stored table of many files is streamed.
TABLE_BATCHES = 4


def as_path_list(paths: str | Iterable[str]) -> list[str]:
    """The distinct paths, in order.  A comma-separated string is one path."""
    return [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))


def distinct_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths as they are, or the files behind them if several paths lead to the same file."""
    if len(paths) < 2:
        return paths
    files = [file for path in paths for file in spark.read.text(path).inputFiles()]
    if len(set(files)) == len(files):
        return paths
    # A file's name may hold characters that stand for others in a path.
    return [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file)) for file in dict.fromkeys(files)]


def read_lines(spark: SparkSession, paths: str | Iterable[str], repair_utf8: bool = True, exact_numbers: bool = True) -> DataFrame:
    """Read text files or folders as one bag of lines.

    Several paths form one union; a file that several of them lead to is read
    once.  Blank lines are kept.  With ``repair_utf8`` invalid bytes become U+FFFD.

    With ``exact_numbers`` the text is scanned once into the shared checkpoint
    folder and numbered there: each scan split counts its lines, and a running
    total over the splits of each file gives the split's offset.  Both steps
    read the stored scan, so they always see the same splits.  Only the small
    per-split table is aggregated; it is broadcast (up to
    :data:`BROADCAST_SPLITS_LIMIT` splits), so lines are never shuffled.

    Without it the files are read once, where the lines are used, and
    ``line_no`` is a struct (split's first byte, row) that orders the lines of
    a file but doesn't count them.
    """
    raw = spark.read.text(distinct_files(spark, as_path_list(paths))).select(
        (F.make_valid_utf8("value") if repair_utf8 else F.col("value")).alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    if not exact_numbers:
        return raw.select("file_name", F.struct("block_start", "row_id").alias("line_no"), "arrived_at", "line")
    folder = fresh_work_dir(spark, "lines")
    raw.write.parquet(folder)
    stored = spark.read.schema(raw.schema).parquet(folder)
    splits = stored.groupBy("file_name", "block_start").agg(F.count(F.lit(1)).alias("n_lines"), F.min("row_id").alias("first_row"))
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
    splits = splits.select("file_name", "block_start", "first_row", "lines_before").checkpoint(eager=True)
    if splits.count() <= BROADCAST_SPLITS_LIMIT:
        splits = F.broadcast(splits)
    number = F.col("lines_before") + F.col("row_id") - F.col("first_row") + 1
    missing = F.raise_error(F.concat(F.lit("no line numbers for a part of "), "file_name")).cast("bigint")
    return stored.join(splits, ["file_name", "block_start"], "left").select(
        "file_name", F.coalesce(number, missing).alias("line_no"), "arrived_at", "line")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table (Parquet with the four line columns)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, name))


def stream_line_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a named line table as a stream.

    A table that is a folder of part files is streamed file by file, oldest
    first, in :data:`TABLE_BATCHES` micro-batches unless
    ``max_files_per_trigger`` says otherwise.  A table in one file is one batch.
    """
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        parts = [part for part in list_children(spark, path) if part.endswith(".parquet")]
        if not parts:
            raise FileNotFoundError(f"no part files in {path}")
        return stream_line_folder(spark, path, max_files_per_trigger or math.ceil(len(parts) / TABLE_BATCHES))
    if f"{name}.parquet" not in list_children(spark, tables_dir):
        raise FileNotFoundError(path)
    return spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_line_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder into which line-table Parquet files are delivered, as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
