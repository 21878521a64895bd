"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE coalesces small shuffles and splits
# skewed ones at run time; the session time zone must be UTC because log times
# are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "linetally", checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied.

    ``checkpoint_dir`` is a folder that all executors share.  Leave it out
    where the cluster's own settings name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, incremental stores and lineage cuts live under it,
    so they survive the loss of any executor.  The setting is read from the
    session; there is no machine-local fallback.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    context_dir = jdir.get() if jdir.isDefined() else None
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if context_dir is None:
        # DataFrame.checkpoint() writes under the context's folder; use the setting.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
