"""Binary files in the shared storage, written and range-read by tasks."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import materialize

#: Bytes of stored files that one task reads back.
TASK_BYTES = 16 << 20


def shared_uri(spark: SparkSession, path: str) -> str:
    """The path with its scheme; one without is on the cluster's default file system, not on each machine's own disk."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def spread_ranges(ranges: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """File ranges (path, offset, size) dealt to as many tasks as their bytes need.

    The rows themselves are tiny, so adaptive execution would leave them all in
    one task if the number were not given.
    """
    ranges = materialize(ranges)
    total = ranges.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return ranges.repartition(1 + total // task_bytes, "path", "offset")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path on it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if uri.startswith(("s3a:", "s3n:")):  # Hadoop's names of the same store
        uri = "s3" + uri[3:]
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


@contextmanager
def published(uri: str) -> Iterator[io.RawIOBase]:
    """Write a file that appears under its name only when it is complete.

    Every attempt of a task writes a file of its own and renames it at the end,
    so a lost or repeated attempt leaves no half-written file in its place.
    """
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(attempt) as out:
        yield out
    if isinstance(store, fs.LocalFileSystem) or store.get_file_info(path).type == fs.FileType.NotFound:
        store.move(attempt, path)
    else:  # another attempt has published the same content
        store.delete_file(attempt)


class FileRange(io.RawIOBase):
    """The bytes start:stop of a stored file as a stream that reads no more than asked for."""

    def __init__(self, uri: str, start: int, stop: int | None = None) -> None:
        store, path = locate(uri)
        self._file = store.open_input_file(path)
        self._at, self._stop = start, self._file.size() if stop is None else stop

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        data = self._file.read_at(max(0, min(len(target), self._stop - self._at)), self._at)
        target[:len(data)] = data
        self._at += len(data)
        return len(data)

    def close(self) -> None:
        if not self.closed:
            self._file.close()
        super().close()


def read_range(uri: str, start: int, size: int) -> bytes:
    """``size`` bytes from ``start``; a negative start counts from the end of the file."""
    store, path = locate(uri)
    with store.open_input_file(path) as file:
        start = max(0, file.size() + start) if start < 0 else start
        return file.read_at(size, start)
