"""Reading corpus tables and placing shared work files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import checkpoint_root, fresh_work_dir


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    Later jobs read the stored rows, so the loss of an executor never repeats
    the work, and a plan that uses the rows twice scans its input once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, purpose: str, rows_together: int | None = None) -> DataFrame:
    """Like :func:`materialize`, but as compressed Parquet: for wide rows.

    Parquet holds a row group in memory to write it, and Spark decodes up to
    4,096 rows of one at once.  Rows of megabytes need a limit, ``rows_together``.
    """
    folder = fresh_work_dir(df.sparkSession, purpose)
    writer = df.write.option("compression", "zstd")
    if rows_together:
        writer = writer.option("parquet.block.row.count.limit", rows_together)
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(rows: DataFrame) -> DataFrame:
    """The same rows, to be handed to Python 8 MB at a time, so long texts don't fill an executor.

    A limit that the session sets itself is left as it is.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, "8m")
    return rows


#: Most ids that are sent to every task; about 40 bytes each there.
BROADCAST_IDS = 2_000_000


def small_enough(stored: DataFrame, limit: int = BROADCAST_IDS) -> DataFrame:
    """Mark stored rows for broadcast when their counted number allows it.

    Beyond ``limit`` rows the join shuffles both sides instead.
    """
    return F.broadcast(stored) if stored.count() <= limit else stored


#: Most list elements that are sent to every task; about 50 bytes each there.
BROADCAST_ELEMENTS = 2_000_000


def short_enough(stored: DataFrame, column: str, limit: int = BROADCAST_ELEMENTS) -> DataFrame:
    """Like :func:`small_enough`, for rows with a list in ``column``: its elements are counted, not the rows."""
    elements = stored.agg(F.coalesce(F.sum(F.size(column) + 1), F.lit(0))).first()[0]
    return F.broadcast(stored) if elements <= limit else stored


def row_key() -> Column:
    """64 bits that name a row by its id and text, for tables where ids are missing or repeated."""
    return F.xxhash64(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def keyed_by_row(docs: DataFrame) -> DataFrame:
    """The texts, with the key of their row as ``doc_id``."""
    return docs.select(row_key().alias("doc_id"), "text")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Each row whole in the column ``doc``, so its columns may have any name, and its ``row_key``."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"), row_key().alias("row_key"))


def drop_rows(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The rows whose key is not a doc_id of ``removed``; texts are not moved if the list is short."""
    removed = small_enough(materialize(removed.select(F.col("doc_id").alias("row_key")).distinct()))
    return with_row_key(docs).join(removed, "row_key", "left_anti").select(*(F.col(f"doc.`{name}`") for name in docs.columns))


def drop_documents(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``removed``; texts are not moved if the list is short."""
    removed = small_enough(materialize(removed.select("doc_id").distinct()))
    return docs.join(removed, "doc_id", "left_anti").select(*(f"`{name}`" for name in docs.columns))
