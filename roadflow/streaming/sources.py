"""Streaming sources: the Kafka topics, or the same records landed as files.

Both give the topic-record layout used everywhere in this package:
kafka_partition, msg_offset, msg_time, msg_key, value. The Kafka connector
is not bundled with Spark; `read_topic` needs it on the classpath
(`spark.jars.packages`), while `read_record_files` works anywhere and is
what the tests use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import PLATE_READS, TOPIC_RECORDS

# Topic names used by the jobs.
DETECTION_TOPIC = "plate-reads"
PASSAGE_TOPIC = "passages"
SPEED_TOPIC = "speeds"
PRESENCE_TOPIC = "section-presence"


def kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed and cast to the topic-record layout."""
    return df.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one Kafka topic as a stream of topic records."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        # Records that are gone from the topic are an error, never skipped.
        .option("failOnDataLoss", "true")
        .load()
    )
    return kafka_records(raw)


def read_record_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files; each new file joins the stream."""
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_plate_read_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed plate reads landed as Parquet files, as a stream."""
    reader = spark.readStream.schema(PLATE_READS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
