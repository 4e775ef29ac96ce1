"""A topic kept as files: records with partition and offset, published in order and readable from any offset.

Records are numbered in publishing order and dealt to the partitions in turn,
so every partition is in order and the order of the whole topic follows from
partition and offset. Each batch has a folder of its own. Publishing a batch
again replaces it and gives the same offsets, so a failed writer just repeats it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.fs import make_dirs, path_exists
from roadflow.operators.ordering import global_positions
from roadflow.schemas import TOPIC_RECORDS

PARTITIONS = 6


def _batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*TOPIC_RECORDS, T.StructField("batch", T.LongType())])).parquet(path)


def publish(records: DataFrame, order: list[str], path: str, batch: int = 0, partitions: int = PARTITIONS) -> None:
    """Append records to the topic at `path`, in `order`, as batch number `batch`.

    `records` has msg_time, msg_key and value. Batches are published one after
    the other, with rising numbers; a topic keeps its number of partitions.
    """
    spark = records.sparkSession
    published = 0
    if path_exists(spark, path):
        last = F.max(F.col("msg_offset") * partitions + F.col("kafka_partition"))
        published = (_batches(spark, path).where(F.col("batch") < batch).agg(last).first()[0] or -1) + 1
    position = F.col("_position") - 1 + published
    global_positions(records, [F.col(c) for c in order], "_position").select(
        (position % partitions).cast("int").alias("kafka_partition"), F.floor(position / partitions).alias("msg_offset"),
        "msg_time", F.col("msg_key").cast("string").alias("msg_key"), "value",
    ).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch}"))


def from_offsets(records: DataFrame, offsets: dict[int, int] | None = None) -> DataFrame:
    """Records at or behind the given offset of their partition; all records of partitions without one."""
    passed: Column = F.lit(False)
    for partition, offset in (offsets or {}).items():
        passed |= (F.col("kafka_partition") == partition) & (F.col("msg_offset") < offset)
    return records.where(~passed)


def read(spark: SparkSession, path: str, offsets: dict[int, int] | None = None) -> DataFrame:
    """The published records, or those from the given offsets on."""
    return from_offsets(_batches(spark, path), offsets).drop("batch")


def follow(spark: SparkSession, path: str, offsets: dict[int, int] | None = None) -> DataFrame:
    """The same as a stream, which new batches join."""
    make_dirs(spark, path)  # the first batch may come later
    return from_offsets(spark.readStream.schema(TOPIC_RECORDS).option("recursiveFileLookup", "true").parquet(path), offsets)


def writer(path: str) -> Callable[[DataFrame, int], None]:
    """Publish the `value` of every micro-batch, keyed by its number."""
    def write(rows: DataFrame, batch: int) -> None:
        publish(rows.select(F.current_timestamp().alias("msg_time"), F.lit(batch).alias("msg_key"), "value"), ["value"], path, batch)
    return write
