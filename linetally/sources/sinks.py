"""Sinks: ordered key<TAB>value text files and tables, published atomically.

Every writer first writes into a fresh staging folder beside the target and
renames it into place only after Spark has committed all tasks.  A job that is
stopped midway therefore never leaves a half-written target behind, and
rerunning it writes the same output.  An existing target is refused before any
work starts.  A job with several outputs stores with each what it was made
from, so that a rerun completes a stopped run of the same inputs only.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import checkpoint_root

# File beside the data of an output that names what it was made from; readers skip it.
ORIGIN_FILE = "_made_from"


def _hadoop_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a folder holds a complete Spark output (its _SUCCESS marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jpath, fs = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def _write_file(spark: SparkSession, path: str, content: str = "") -> None:
    jpath, fs = _hadoop_path(spark, path)
    out = fs.create(jpath)
    out.write(bytearray(content.encode()))
    out.close()


def refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def made_from(spark: SparkSession, path: str, origin: str) -> bool:
    """Whether ``path`` holds a complete output of ``origin``; an output of anything else is refused."""
    if not path_exists(spark, path):
        return False
    jpath, fs = _hadoop_path(spark, f"{path.rstrip('/')}/{ORIGIN_FILE}")
    if is_committed(spark, path) and fs.exists(jpath):
        stream = fs.open(jpath)
        found = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if found == origin:
            return True
    raise FileExistsError(f"output path already exists and was made from other inputs: {path}")


def publish(spark: SparkSession, path: str, write: Callable[[str], None], staging_parent: str | None = None, origin: str | None = None) -> str:
    """Run ``write(staging)`` and move the staging folder to ``path``.

    Raises FileExistsError when ``path`` already exists.  The staging folder is
    created by this call (beside ``path``, or under ``staging_parent`` on the
    same file system); it is removed here only if the write fails.  ``origin``
    is stored with the output for :func:`made_from`.
    """
    refuse_existing(spark, path)
    target, fs = _hadoop_path(spark, path)
    if staging_parent:
        staging_name = f"{staging_parent.rstrip('/')}/{uuid.uuid4().hex}"
    else:
        staging_name = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    staging, _ = _hadoop_path(spark, staging_name)
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    try:
        write(staging_name)
        if origin is not None:
            _write_file(spark, f"{staging_name}/{ORIGIN_FILE}", origin)
    except BaseException:
        if fs.exists(staging):
            fs.delete(staging, True)
        raise
    if not fs.rename(staging, target):
        raise OSError(f"could not move {staging_name} to {path}")
    return path


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has published itself in this run."""
    target, fs = _hadoop_path(spark, path)
    fs.delete(target, True)


def kv_line(columns: Sequence[str | Column], sep: str = "\t") -> Column:
    """Render columns as one unquoted, unescaped line (NULL renders as empty)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(sep, *parts).alias("value")


def ordered_kv(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column | str], sep: str = "\t") -> DataFrame:
    """One text column holding the rows in total order, in a single partition.

    The rows are sorted by a parallel range-partitioned sort and materialized
    in the shared checkpoint folder; only then are the sorted ranges
    concatenated, in order, into one partition for the single output file.
    Without the checkpoint the single-partition step would pull the whole sort
    into one task.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.orderBy(*order_by).select(kv_line(columns, sep)).checkpoint(eager=True)
    return ranges.coalesce(1)


def write_kv(df: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[Column | str], sep: str = "\t",
             origin: str | None = None) -> str:
    """Write one totally ordered, unquoted ``key<TAB>value`` text file."""
    refuse_existing(df.sparkSession, path)
    text = ordered_kv(df, columns, order_by, sep)
    return publish(df.sparkSession, path, lambda out: text.write.text(out), origin=origin)


def sharded_kv(df: DataFrame, columns: Sequence[str], key: str, shards: int, sep: str = "\t") -> DataFrame:
    """Hash-partition rows by ``key`` into ``shards`` partitions, each sorted by key."""
    return df.repartition(shards, key).sortWithinPartitions(key).select(kv_line(columns, sep))


def write_kv_sharded(df: DataFrame, path: str, columns: Sequence[str], key: str, shards: int = 4, sep: str = "\t") -> str:
    """Write ``shards`` text files: each key in exactly one, each file sorted by key.

    A shard without keys is an empty file.
    """
    spark = df.sparkSession
    text = sharded_kv(df, columns, key, shards, sep)

    def write(out: str) -> None:
        text.write.text(out)
        written = {int(m[1]) for name in list_children(spark, out) if (m := re.match(r"part-(\d+)", name))}
        for shard in set(range(shards)) - written:
            _write_file(spark, f"{out}/part-{shard:05d}.txt")

    return publish(spark, path, write)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), origin: str | None = None) -> str:
    """Write a Parquet table, published atomically."""
    def _write(out: str) -> None:
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(out)

    return publish(df.sparkSession, path, _write, origin=origin)


def read_counts(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Load saved ``key<TAB>count`` text (as written by :func:`write_kv`) as (key, cnt).

    The count must be a signed 64-bit integer; a malformed line fails the read
    unless ``on_error='drop'``.  Keys holding a tab or line break do not
    survive the text format.
    """
    from linetally.operators.extract import parse_saved_counts, well_formed
    from linetally.sources.lines import read_lines

    parsed = well_formed(parse_saved_counts(read_lines(spark, path, exact_numbers=False)), on_error)
    return parsed.select(F.col("ip").alias("key"), "cnt")
