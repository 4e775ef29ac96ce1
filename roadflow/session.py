"""Spark session settings and shared working folders.

Every job in this package runs on whatever `SparkSession` the caller hands it.
`build_session` is a convenience for scripts and tests; on a cluster the
session comes from `spark-submit` and its settings win.

Work that needs a durable folder (checkpoints, merged tables, saved models)
goes under the cluster's `spark.checkpoint.dir`, which must be a shared
file system. Only when that setting is missing (local runs, tests) do we
create a folder of our own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, a RocksDB state store for streams, and no UI server.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (passages per window, latest traversal per plate,
    # dedup keys) lives off-heap in RocksDB, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Spark removes a checkpoint's files once the DataFrame that made it is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "roadflow",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all workers share")
        configured = tempfile.mkdtemp(prefix="roadflow-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "roadflow-work", job, uuid.uuid4().hex)
    return path


def prepare_session(spark: SparkSession) -> None:
    """Pin what results depend on: UTC day and hour boundaries, and a checkpoint folder.

    All times in the data and in results are UTC, so the session clock is
    pinned to UTC whatever the caller's default. Sizing settings are left
    to the cluster.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df.checkpoint(eager=True)` into the shared checkpoint folder (set up if missing)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
