"""Tables kept as one committed Parquet folder per micro-batch or run.

Without a transactional table format, a result table that must be updated
after every batch and survive restarts is stored as a log: each batch writes
its rows into ``<root>/batches/batch_id=N`` through a staging folder that is
renamed into place only once complete.  A replayed batch whose folder is
already committed is skipped, so every batch lands exactly once.  Reading the
log folds it into the current table: *upsert* logs keep the newest row per
key, *add* logs sum increments per key.  :meth:`BatchLog.compact` folds all
batches up to one id into a snapshot; later reads start from the newest
snapshot, so reading stays cheap however many batches have run.  What two
snapshots cover is removed, if the same log object has written it, so the
folder of a long-running job does not grow with its number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.sinks import is_committed, list_children, publish, remove_made


class BatchLog:
    """A folder of committed per-batch Parquet outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, int] = {}  # folders made by this object, with their last batch

    @property
    def batches_dir(self) -> str:
        return f"{self.root}/batches"

    def batch_path(self, batch_id: int) -> str:
        return f"{self.batches_dir}/batch_id={batch_id}"

    def committed_ids(self, after: int | None = None, up_to: int | None = None) -> list[int]:
        """Ids of the committed batches in (``after``, ``up_to``].

        The folder is listed once; only batches in the range are checked for
        their commit marker, so reads after a snapshot stay cheap.
        """
        names = [n for n in list_children(self.spark, self.batches_dir) if n.startswith("batch_id=")]
        ids = sorted(int(n.split("=", 1)[1]) for n in names)
        ids = [i for i in ids if (after is None or i > after) and (up_to is None or i <= up_to)]
        return [i for i in ids if is_committed(self.spark, self.batch_path(i))]

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch exactly once; returns False when it was already committed."""
        path = self.batch_path(batch_id)
        if is_committed(self.spark, path):
            return False
        publish(self.spark, path, lambda out: df.write.parquet(out), staging_parent=f"{self.root}/_staging")
        self._written[path] = batch_id
        return True

    def snapshot_path(self, batch_id: int) -> str:
        return f"{self.root}/snapshots/upto={batch_id}"

    def snapshot_ids(self) -> list[int]:
        ids = []
        for name in list_children(self.spark, f"{self.root}/snapshots"):
            if name.startswith("upto=") and is_committed(self.spark, f"{self.root}/snapshots/{name}"):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def read(self, schema: str, up_to: int | None = None) -> DataFrame:
        """The log up to ``up_to`` (default: all), with ``batch_id``.

        Starts from the newest snapshot at or before ``up_to`` (its rows carry
        the snapshot's batch id) and adds the batches committed after it.
        """
        snapshots = [i for i in self.snapshot_ids() if up_to is None or i <= up_to]
        base = snapshots[-1] if snapshots else None
        ids = self.committed_ids(after=base, up_to=up_to)
        frames = []
        if base is not None:
            snap = self.spark.read.schema(schema).parquet(self.snapshot_path(base))
            frames.append(snap.withColumn("batch_id", F.lit(base).cast("bigint")))
        if ids:
            paths = [self.batch_path(i) for i in ids]
            frame = self.spark.read.schema(schema).option("basePath", self.batches_dir).parquet(*paths)
            frames.append(frame.withColumn("batch_id", F.col("batch_id").cast("bigint")))
        if not frames:
            return self.spark.createDataFrame([], f"{schema}, batch_id bigint")
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def compact(self, fold: Callable[[DataFrame], DataFrame], schema: str, up_to: int) -> bool:
        """Fold the log up to ``up_to`` into a snapshot (rows without batch id).

        ``fold`` turns the log into the current table (e.g. :func:`upsert_view`).
        Returns False when that snapshot already exists.  The snapshot before
        this one and the batches after it stay, for readers that began earlier.
        """
        path = self.snapshot_path(up_to)
        if is_committed(self.spark, path):
            return False
        folded = fold(self.read(schema, up_to))
        publish(self.spark, path, lambda out: folded.write.parquet(out), staging_parent=f"{self.root}/_staging")
        older = [i for i in self.snapshot_ids() if i < up_to]
        if older:
            self.remove_written(older[-1])
        self._written[path] = up_to
        return True

    def remove_written(self, covered: int) -> None:
        """Remove the batches up to ``covered`` and the snapshots before it, as far as this object made them."""
        kept = self.snapshot_path(covered)
        for path in [p for p, last in self._written.items() if last <= covered and p != kept]:
            remove_made(self.spark, path)
            del self._written[path]

    def latest(self, schema: str, before: int | None = None) -> DataFrame:
        """The rows of the newest committed batch (optionally older than ``before``)."""
        names = [n for n in list_children(self.spark, self.batches_dir) if n.startswith("batch_id=")]
        ids = sorted((int(n.split("=", 1)[1]) for n in names), reverse=True)
        for i in ids:
            if (before is None or i < before) and is_committed(self.spark, self.batch_path(i)):
                return self.spark.read.schema(schema).parquet(self.batch_path(i))
        return self.spark.createDataFrame([], schema)


def ddl(df: DataFrame) -> str:
    """A DataFrame's schema as a DDL column list."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def upsert_view(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Newest value of each key across an upsert log."""
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def add_view(log: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sum of the increments of each key across an add log."""
    return log.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
