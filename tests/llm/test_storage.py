"""Where binary files go, and how many tasks read them back."""

from __future__ import annotations

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from linetally.llm.storage import locate, shared_uri, spread_ranges


def test_small_rows_of_large_ranges_reach_many_tasks(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    ranges = spark.createDataFrame([("file", i * 1000, 1000) for i in range(40)], "path string, offset long, size long")
    tasks = spread_ranges(ranges, task_bytes=2000).groupBy(F.spark_partition_id()).count()
    assert tasks.count() > 5 and tasks.agg(F.sum("count")).first()[0] == 40
    assert spread_ranges(ranges.limit(0)).count() == 0


def test_paths_without_a_scheme_are_on_the_cluster_s_file_system(spark, monkeypatch):
    assert shared_uri(spark, "/made/up") == "file:/made/up"
    assert shared_uri(spark, "file:/made/up") == "file:/made/up"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://127.0.0.1:1")
    try:
        assert shared_uri(spark, "/made/up") == "hdfs://127.0.0.1:1/made/up"
    finally:
        conf.set("fs.defaultFS", before)


@pytest.mark.parametrize("uri, asked", [("s3a://b/c", "s3://b/c"), ("s3n://b/c", "s3://b/c"), ("gs://b/c", "gs://b/c")])
def test_other_names_of_a_store(monkeypatch, uri, asked):
    class Known:
        from_uri = staticmethod(lambda uri: ("store", uri))

    monkeypatch.setattr(fs, "FileSystem", Known)
    assert locate(uri) == ("store", asked)
