"""Run-after-run merging of newly delivered files into a stored count table.

A store folder holds one committed folder per run, ``runs/run=N``, with the
run's count increments (``counts``) and the names of the files it merged
(``files``).  A run writes both into a staging folder and publishes them with
one rename, so a run stopped midway leaves the table exactly as before, and
the next run redoes its work.  Files already recorded are skipped, so every
file is merged once whatever the split into runs.  The current table is the
sum of the increments of all committed runs.  Every 20th run also stores the
sums and file names so far as a snapshot, ``snapshots/upto=N``, so that reading
the table takes a snapshot and fewer than 20 runs, however many there were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import checkpoint_root, fresh_work_dir
from linetally.sources.lines import read_named_table
from linetally.sources.sinks import is_committed, list_children, publish


# Largest number of new file names shipped to every task as a broadcast.
BROADCAST_FILES_LIMIT = 1_000_000
# Runs between two snapshots of a stored table.
SNAPSHOT_EVERY = 20


class IncrementalCounts:
    """A keyed count table fed by whole files, each merged exactly once."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def _stored(self, folder: str, prefix: str) -> list[int]:
        """Numbers of the complete runs or snapshots."""
        names = [n for n in list_children(self.spark, f"{self.root}/{folder}") if n.startswith(prefix)]
        return sorted(int(n.removeprefix(prefix)) for n in names if is_committed(self.spark, f"{self.root}/{folder}/{n}/files"))

    def _runs(self) -> list[int]:
        return self._stored("runs", "run=")

    def _read(self, part: str, schema: str) -> DataFrame:
        last = max(self._stored("snapshots", "upto="), default=0)
        paths = [f"{self.root}/snapshots/upto={last}/{part}"] if last else []
        paths += [f"{self.root}/runs/run={n}/{part}" for n in self._runs() if n > last]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _snapshot(self, run: int) -> None:
        """Store the table and the merged file names up to ``run``."""
        table, files = self.table(), self.merged_files()

        def write(staging: str) -> None:
            table.write.parquet(f"{staging}/counts")
            files.write.parquet(f"{staging}/files")

        publish(self.spark, f"{self.root}/snapshots/upto={run}", write, staging_parent=f"{self.root}/_staging")

    def merged_files(self) -> DataFrame:
        return self._read("files", "file_name string")

    def table(self) -> DataFrame:
        increments = self._read("counts", f"{self.key} string, cnt bigint")
        return increments.groupBy(self.key).agg(F.sum("cnt").cast("bigint").alias("cnt"))

    def malformed_lines(self) -> DataFrame | None:
        """The lines that runs could not parse, or None if no run has looked for any."""
        paths = [f"{self.root}/runs/run={n}/malformed" for n in self._runs()]
        paths = [path for path in paths if is_committed(self.spark, path)]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, lines: DataFrame, count: Callable[[DataFrame], DataFrame],
              malformed: Callable[[DataFrame], DataFrame] | None = None) -> int | None:
        """Count the lines of files not merged before and record them as a new run.

        ``count`` turns a line table into (key, cnt) increments, and
        ``malformed`` into the lines to be set aside with the run.  Returns the
        new run number, or None when there was nothing new.
        """
        # Work out the new file names on the narrow file_name column alone and
        # materialize them; the lines are then filtered against that list,
        # broadcast while it is small, so the line text is not shuffled.
        checkpoint_root(self.spark)
        files = lines.select("file_name").distinct().join(self.merged_files(), "file_name", "left_anti")
        files = files.checkpoint(eager=True)
        n_files = files.count()
        if n_files == 0:
            return None
        fresh = lines.join(F.broadcast(files) if n_files <= BROADCAST_FILES_LIMIT else files, "file_name", "left_semi")
        runs = self._runs()
        run = (runs[-1] + 1) if runs else 1
        increments = count(fresh)

        def write(staging: str) -> None:
            increments.write.parquet(f"{staging}/counts")
            if malformed is not None:
                malformed(fresh).write.parquet(f"{staging}/malformed")
            files.write.parquet(f"{staging}/files")

        publish(self.spark, f"{self.root}/runs/run={run}", write, staging_parent=f"{self.root}/_staging")
        if run % SNAPSHOT_EVERY == 0:
            self._snapshot(run)
        return run


def incremental_word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the prose files into a fresh stored word-count table and return it.

    Later runs over the same store add only files delivered since; a rerun
    over the same files adds nothing.
    """
    from linetally.plans.prose import word_counts_of

    store = IncrementalCounts(spark, fresh_work_dir(spark, "word-count-merge"), "word")
    store.merge(read_named_table(spark, tables_dir, "prose_lines"), word_counts_of)
    return store.table().orderBy("word")


def merge_ip_counts_with_history(spark: SparkSession, store_root: str, access_lines: DataFrame,
                                 saved_lines: DataFrame) -> DataFrame:
    """Keep one per-address count table fed by saved count files and fresh access logs.

    Saved ``address<TAB>count`` files and access-log files are each merged
    once, whenever they first appear; rerunning with the same files adds
    nothing, and a stopped run leaves the table as it was.  Malformed saved
    lines are kept with the run (:meth:`IncrementalCounts.malformed_lines`).
    """
    from linetally.operators import extract
    from linetally.plans.access import ip_counts_of
    from linetally.plans.saved_counts import TABLE, merged_counts_of

    store = IncrementalCounts(spark, store_root, "ip")
    store.merge(saved_lines, merged_counts_of, lambda lines: extract.malformed_rows(extract.parse_saved_counts(lines), TABLE))
    store.merge(access_lines, ip_counts_of)
    return store.table()
