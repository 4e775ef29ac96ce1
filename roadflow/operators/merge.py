"""Upserts into Parquet tables without a table format: merge by key, idempotently.

Each merge reads only the key columns of the target (column pruning) and
appends rows whose key is new, so re-applying a batch adds nothing. Writes
go through Spark's commit protocol: a failed batch leaves no partial files,
and running it again is safe.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.fs import partition_filter, path_exists
from roadflow.schemas import PLATE_READS, PLATE_READS_BY_DAY


def read_table_with_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLATE_READS_BY_DAY).parquet(path)


def merge_reads_batch(spark: SparkSession, table_path: str, batch: DataFrame, days: list | None = None) -> None:
    """Insert the batch's reads whose read_id is not yet in the table (partitioned by day of ts).

    A re-sent copy has the same ts as its original, so it can only collide
    with rows in the same day partition: the lookup reads just the days the
    batch touches (a handful of literal values, computed here unless given),
    not the whole table.
    """
    rows = batch.dropDuplicates(["read_id"]).withColumn("day", F.to_date("ts"))
    if path_exists(spark, table_path):
        if days is None:
            days = [r[0] for r in rows.select("day").distinct().collect()]
        known = read_table_with_day(spark, table_path).filter(partition_filter("day", days)).select("read_id")
        rows = rows.join(known, "read_id", "left_anti")
    rows.select(*PLATE_READS.fieldNames(), "day").write.mode("append").partitionBy("day").parquet(table_path)


def merge_reads_by_arrival_day(spark: SparkSession, table_path: str, reads: DataFrame) -> DataFrame:
    """Apply reads in batches of one arrival day (UTC), in day order, and return the table.

    The list of arrival days is small (bounded by the time span); each batch
    is a distributed job.
    """
    arrival = reads.withColumn("_arrival_day", F.to_date("received_at"))
    # One small job lists every batch and the detection days it touches.
    plan = (
        arrival.groupBy("_arrival_day")
        .agg(F.collect_set(F.coalesce(F.to_date("ts").cast("string"), F.lit(""))).alias("_days"))
        .orderBy("_arrival_day")
        .collect()
    )
    for row in plan:
        days = [None if d == "" else datetime.date.fromisoformat(d) for d in row["_days"]]
        batch = arrival.filter(F.col("_arrival_day") == F.lit(row["_arrival_day"])).drop("_arrival_day")
        merge_reads_batch(spark, table_path, batch, days)
    return read_table_with_day(spark, table_path)


# Key and order of passage records in the passage table.
PASSAGE_KEY = ["plate", "entry_gate", "exit_gate", "departed_at"]
RECORD_ORDER = ["msg_time", "kafka_partition", "msg_offset"]
PASSAGE_VALUES = ["arrived_at", "length_km", "sightings"]


def last_record_per_key(records: DataFrame) -> DataFrame:
    """Per passage key, the values of its last record in (msg_time, partition, offset) order."""
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    payload = F.struct(*[F.col(c) for c in PASSAGE_VALUES], F.col("msg_time").alias("updated_at"), order.alias("_order"))
    return records.groupBy(*PASSAGE_KEY).agg(F.max_by(payload, order).alias("_last")).select(
        *PASSAGE_KEY, *[F.col(f"_last.{c}").alias(c) for c in PASSAGE_VALUES], "_last.updated_at", "_last._order"
    )


class PassageTable:
    """A passage table kept up to date by hourly batches of passage records.

    Layout under `path`: `data/day=.../` (the table, partitioned by the UTC
    day of departure) and `batches/<batch id>` (one marker per applied batch).
    A batch replaces only the day partitions it touches: it reads them, keeps
    the newer record per key, stages the result, and swaps it in with a
    dynamic partition overwrite. Re-applying a batch changes nothing, and a
    restart skips the batches that already have a marker.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.data = os.path.join(path, "data")
        self.markers = os.path.join(path, "batches")

    def applied(self) -> set[str]:
        if not path_exists(self.spark, self.markers):
            return set()
        return {r[0] for r in self.spark.read.text(self.markers).collect()}

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.data):
            return None
        return self.spark.read.parquet(self.data)

    def apply(self, batch_id: str, records: DataFrame) -> None:
        latest = last_record_per_key(records).withColumn("day", F.to_date("departed_at"))
        current = self.read()
        if current is not None:
            days = [r[0] for r in latest.select("day").distinct().collect()]
            touched = current.filter(partition_filter("day", days))
            both = touched.unionByName(latest)
            newest = Window.partitionBy(*PASSAGE_KEY).orderBy(F.col("_order").desc())
            latest = both.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").drop("_n")
        stage = os.path.join(self.path, "staging", batch_id)
        latest.write.mode("overwrite").parquet(stage)
        (
            self.spark.read.parquet(stage)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.data)
        )
        self.mark(batch_id)

    def mark(self, batch_id: str) -> None:
        """Note that a batch is wholly applied."""
        self.spark.createDataFrame([(batch_id,)], "value string").write.mode("append").text(self.markers)

    def apply_all(self, batches: list[tuple[str, DataFrame]]) -> None:
        done = self.applied()
        for batch_id, records in batches:
            if batch_id not in done:
                self.apply(batch_id, records)

    def table(self) -> DataFrame:
        return self.read().select(*PASSAGE_KEY, *PASSAGE_VALUES, "updated_at")
