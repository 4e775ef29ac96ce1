"""Trips from a stream of reads: published once they are over, and corrected by reads that came too late.

Two queries, linked by a table. The first splits each micro-batch: reads in
time go to one table, those behind the watermark to another, each read_id once
in one of them. The second groups the reads in time into sessions, with state
bounded by the same watermark. Corrections are a batch job over both results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.fs import make_dirs, partition_filter
from roadflow.functions.speed import travel_seconds
from roadflow.schemas import PLATE_READS_BY_DAY
from roadflow.streaming import sinks

DELAY_MINUTES = 20
GAP_SECONDS = 30 * 60


def splitter(root: str, delay_minutes: int = DELAY_MINUTES):
    """A batch writer that appends reads to `<root>/timely` or `<root>/late`, both partitioned by day.

    A read is late if it lies `delay_minutes` or more behind the latest one of all earlier
    batches. `<root>/marks` keeps the latest time of every batch, so a batch that
    runs again is split as before, and rows already written are left out.
    """
    timely, late, marks = (os.path.join(root, name) for name in ("timely", "late", "marks"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for path in (timely, late, marks):
            make_dirs(spark, path)
        earlier = spark.read.schema("latest timestamp, batch_id long").parquet(marks).where(F.col("batch_id") < batch_id)
        behind = F.col("ts") <= F.lit(earlier.agg(F.max("latest")).first()[0]).cast("timestamp") - F.make_interval(mins=F.lit(delay_minutes))
        rows = batch.withColumns({"day": F.to_date("ts"), "behind": F.coalesce(behind, F.lit(False))}).persist()
        try:
            days = [r[0] for r in rows.where("behind").select("day").distinct().collect()]
            used = spark.read.schema(PLATE_READS_BY_DAY).parquet(timely).where(partition_filter("day", days)).select("read_id")
            sinks.keyed_append_writer(late, ["read_id"], ["day"])(rows.where("behind").drop("behind").join(used, "read_id", "left_anti"), batch_id)
            sinks.keyed_append_writer(timely, ["read_id"], ["day"])(rows.where("NOT behind").drop("behind"), batch_id)
            sinks.batch_folder_writer(marks)(rows.agg(F.max("ts").alias("latest")), batch_id)
        finally:
            rows.unpersist()
    return write


def trip_stream(timely: DataFrame, gap_seconds: int = GAP_SECONDS, delay_minutes: int = DELAY_MINUTES) -> DataFrame:
    """Each plate's reads split wherever it is unseen for more than `gap_seconds`, as sessions (append mode)."""
    order = F.struct("ts", "read_id")
    # Sessions end just before their gap is over; times are whole seconds.
    session = F.session_window("ts", f"{gap_seconds} seconds 500 milliseconds")
    return timely.withWatermark("ts", f"{delay_minutes} minutes").groupBy("plate", session).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.min_by("gate", order).alias("first_gate"), F.max_by("gate", order).alias("last_gate"),
        F.count(F.lit(1)).alias("reads"), F.min_by("read_id", order).alias("first_read_id"), F.max_by("read_id", order).alias("last_read_id"),
    ).drop("session_window")


def run_trips(reads: DataFrame, root: str, available_now: bool = False) -> list[StreamingQuery]:
    """Publish trips of real plates to `<root>/trips`, and keep late reads in `<root>/late`.

    With `available_now` the reads are all split before trips are made of them.
    """
    spark = reads.sparkSession
    usable = reads.filter("ts IS NOT NULL AND plate != 0")
    split = sinks.start(usable, splitter(root), f"{root}/checkpoints/split", output_mode="append", available_now=available_now)
    if available_now:
        split.awaitTermination()
    make_dirs(spark, f"{root}/timely")
    timely = spark.readStream.schema(PLATE_READS_BY_DAY).parquet(f"{root}/timely")
    return [split, sinks.start(trip_stream(timely), sinks.batch_folder_writer(f"{root}/trips"), f"{root}/checkpoints/trips",
                               output_mode="append", available_now=available_now)]


def corrected_trips(trips: DataFrame, late: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Published trips with all late reads put in: a read may lengthen a trip, join two, or be a trip of its own."""
    single = late.select("plate", *[F.col("ts").alias(c) for c in ("start_ts", "end_ts")], *[F.col("gate").alias(c) for c in ("first_gate", "last_gate")],
                         F.lit(1).cast("long").alias("reads"), *[F.col("read_id").alias(c) for c in ("first_read_id", "last_read_id")])
    ordered = Window.partitionBy("plate").orderBy("start_ts", "first_read_id")
    before = F.max("end_ts").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((travel_seconds(before, "start_ts") > gap_seconds).cast("int"), F.lit(1))
    parts = trips.select(single.columns).unionByName(single).withColumn("new", new).withColumn("trip", F.sum("new").over(ordered))
    return parts.groupBy("plate", "trip").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.min_by("first_gate", F.struct("start_ts", "first_read_id")).alias("first_gate"),
        F.max_by("last_gate", F.struct("end_ts", "last_read_id")).alias("last_gate"), F.sum("reads").alias("reads")).drop("trip")


def current_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trips that `run_trips` has published under `root`, corrected by the late reads so far."""
    trips = spark.read.schema("plate long, start_ts timestamp, end_ts timestamp, first_gate int, last_gate int, reads long, first_read_id long, last_read_id long"
                              ).parquet(f"{root}/trips")
    return corrected_trips(trips, spark.read.schema(PLATE_READS_BY_DAY).parquet(f"{root}/late"))
