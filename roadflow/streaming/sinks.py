"""Streaming sinks that stay correct when a micro-batch is run twice.

`foreachBatch` is at-least-once: after a failure Spark re-runs the last
batch with the same data. Every writer here is idempotent per batch id
(it overwrites that batch's own output) or per key (it skips rows already
in the target), and every query is started with a checkpoint location so a
restart resumes from the last committed offsets and state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.fs import partition_filter, path_exists


def start(
    df: DataFrame,
    batch_writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start `df` with a batch writer and a checkpoint; optionally drain what is available and stop."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch_writer)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def batch_folder_writer(path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                        whole: bool = False) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch under `<path>/<partitions>/batch_id=<id>/`, replacing it on re-runs.

    The table's own partition columns (such as day) come first, so readers
    prune by them; the batch id level makes a re-run overwrite exactly the
    folders that batch wrote before. With `whole`, every batch is the whole
    result and takes the place of all earlier ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        parts = (partition_by or []) + ["batch_id"]
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole else "dynamic")
            .partitionBy(*parts)
            .format(fmt)
            .save(path)
        )
    return write


def keyed_append_writer(
    path: str, key: list[str], partition_by: list[str] | None = None, earliest: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """Append rows whose key is not yet in the table at `path` (exactly once per key).

    With `partition_by` (a column determined by the key, such as a day), the
    lookup reads only the partitions the batch touches. Of several rows of a
    batch with one key, the one with the smallest `earliest` column stays.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if earliest:
            rows = batch.groupBy(*[c for c in batch.columns if c != earliest]).agg(F.min(earliest).alias(earliest))
        else:
            rows = batch.dropDuplicates(key)
        spark = batch.sparkSession
        if path_exists(spark, path):
            existing = spark.read.schema(rows.schema).parquet(path)
            if partition_by:
                values = [r[0] for r in rows.select(partition_by[0]).distinct().collect()]
                existing = existing.filter(partition_filter(partition_by[0], values))
            known = existing.select(*key)
            rows = rows.join(known, [rows[k].eqNullSafe(known[k]) for k in key], "left_anti")
        writer = rows.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return write


def topic_writer(servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """Publish each micro-batch's `value` to Kafka, keyed by `key` or by the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        key = F.col("key") if "key" in batch.columns else F.lit(str(batch_id))
        (
            batch.select(key.cast("string").alias("key"), F.col("value").cast("string"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
    return write


def record_file_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Publish each micro-batch's records as files, one folder per batch (a file-based topic)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        key = F.col("key") if "key" in batch.columns else F.lit(str(batch_id))
        batch.select(key.alias("key"), "value").write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id:012d}"))
    return write


def keeping_changes(writer: Callable[[DataFrame, int], None], path: str, whole: bool = False) -> Callable[[DataFrame, int], None]:
    """Publish each micro-batch with `writer` and also add its rows to the change table at `path`.

    If every batch is the `whole` result, the table only holds the newest.
    """
    keep = batch_folder_writer(path, whole=whole)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            keep(batch, batch_id)
            writer(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def current_rows(changes: DataFrame, key: list[str]) -> DataFrame:
    """The newest row of every key in a change table."""
    rest = [c for c in changes.columns if c not in {*key, "batch_id"}]
    newest = changes.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_newest"))
    return newest.select(*key, "_newest.*")


def preview_writer(rows: int = 20) -> Callable[[DataFrame, int], None]:
    """Print a preview of each micro-batch (for the smoke job)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.show(rows, truncate=False)
    return write


def preview(df: DataFrame, rows: int = 20, checkpoint: str | None = None) -> StreamingQuery | None:
    """Print a table's schema and first rows, or attach a printing sink to a stream.

    For a stream, `checkpoint` is required and the started query is returned.
    """
    if not df.isStreaming:
        df.printSchema()
        df.show(rows, truncate=False)
        return None
    if checkpoint is None:
        raise ValueError("a streaming preview needs a checkpoint location")
    return start(df, preview_writer(rows), checkpoint, output_mode="append")
