"""Cleaning jobs over plate reads: time normalisation, replay rebasing, the
clean detection table and the incremental deduplicated table."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.speed import travel_seconds
from roadflow.functions.text import normalize_country
from roadflow.operators import cleaning as C
from roadflow.operators.merge import merge_reads_by_arrival_day
from roadflow.operators.ordering import with_previous
from roadflow.operators.reads import READ_COLUMNS, unique_reads
from roadflow.plans.quality import DOUBLE_READ_SECONDS
from roadflow.schemas import PLATE_READS_BY_DAY
from roadflow.session import work_dir
from roadflow.sources.tables import read_plate_reads

DEFAULT_REPLAY_START = "2030-01-01 00:00:00"


def strip_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every read (copies kept) with its UTC day and 'HH:mm:ss' time of day."""
    return C.strip_dates(read_plate_reads(spark, tables_dir))


STRIP_DATES_SQL = """
SELECT read_id, plate, gate, lane, CAST(ts AS DATE) AS day, strftime(ts, '%H:%M:%S') AS time_of_day, country
FROM plate_reads
"""


def rebase_history(spark: SparkSession, tables_dir: str, start: str = DEFAULT_REPLAY_START) -> DataFrame:
    """The whole history moved so that it starts at `start`, gaps unchanged."""
    return C.rebase_history(read_plate_reads(spark, tables_dir), start)


REBASE_HISTORY_SQL = """
WITH m AS (SELECT min(epoch(ts)) AS t0 FROM plate_reads)
SELECT read_id, plate, gate, lane,
       timezone('UTC', to_timestamp(epoch(TIMESTAMPTZ '2030-01-01 00:00:00+00') + epoch(ts) - t0)) AS ts, country,
       timezone('UTC', to_timestamp(epoch(TIMESTAMPTZ '2030-01-01 00:00:00+00') + epoch(received_at) - t0)) AS received_at
FROM plate_reads, m
"""


def classify_reads(
    unique: DataFrame, max_gap_s: int = DOUBLE_READ_SECONDS
) -> DataFrame:
    """Each read with `reason`: NULL when clean, else no_time, no_gate or double_read.

    Double reads are found in the same pass as the clean rows (previous read
    of the same real plate at the same gate), so no join is needed.
    """
    located = unique.filter(F.col("ts").isNotNull() & F.col("gate").isNotNull())
    # Plate 0 is not one vehicle, so it has no double reads and skips the window.
    unreadable = located.filter(F.col("plate") == 0).withColumn("reason", F.lit(None).cast("string"))
    prev = with_previous(
        located.filter(F.col("plate") != 0), ["plate", "gate"], ["ts", "read_id"], ["ts"], out="_prev", bucket_seconds=None
    )
    double = F.col("_prev").isNotNull() & (
        travel_seconds(F.col("_prev.ts"), F.col("ts")) <= max_gap_s
    )
    located = prev.withColumn("reason", F.when(double, F.lit("double_read"))).drop("_prev")
    unusable = unique.filter(F.col("ts").isNull() | F.col("gate").isNull()).withColumn(
        "reason", F.when(F.col("ts").isNull(), F.lit("no_time")).otherwise(F.lit("no_gate"))
    )
    return located.unionByName(unreadable).unionByName(unusable)


def write_clean_reads(classified: DataFrame, out_path: str) -> None:
    """Clean rows to `<out>/clean` (partitioned by day of ts), the rest to `<out>/quarantine`.

    Both outputs come from one classification, kept for the two writes
    (memory and disk; a lost executor's part is recomputed from lineage).
    """
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    clean = classified.filter(F.col("reason").isNull()).withColumn("country", normalize_country("country"))
    (
        clean.select(*READ_COLUMNS, F.to_date("ts").alias("day"))
        .repartitionByRange("day", "ts", "read_id")  # few files a day, however many tasks there are
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(os.path.join(out_path, "clean"))
    )
    classified.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(out_path, "quarantine"))
    classified.unpersist()


def clean_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean detection table: one row per usable read, double reads removed, country normalised."""
    out = work_dir(spark, "clean_reads")
    reads = read_plate_reads(spark, tables_dir)
    write_clean_reads(classify_reads(unique_reads(reads)), out)
    return spark.read.schema(PLATE_READS_BY_DAY).parquet(os.path.join(out, "clean")).select(*READ_COLUMNS)


CLEAN_READS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads),
l AS (SELECT * FROM r WHERE ts IS NOT NULL AND gate IS NOT NULL),
o AS (SELECT *, lag(ts) OVER (PARTITION BY plate, gate ORDER BY ts, read_id) AS prev_ts FROM l)
SELECT read_id, plate, gate, lane, timezone('UTC', ts) AS ts,
       nullif(upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '') AS country,
       timezone('UTC', received_at) AS received_at
FROM o WHERE NOT (plate <> 0 AND prev_ts IS NOT NULL AND epoch(ts) - epoch(prev_ts) <= 2)
"""


def merge_plate_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A deduplicated read table built by merging one arrival day of reads at a time."""
    table = os.path.join(work_dir(spark, "merge_plate_reads"), "reads")
    return merge_reads_by_arrival_day(spark, table, read_plate_reads(spark, tables_dir)).select(
        *READ_COLUMNS, "day"
    )


MERGE_PLATE_READS_SQL = """
SELECT DISTINCT read_id, plate, gate, lane, timezone('UTC', ts) AS ts, country,
       timezone('UTC', received_at) AS received_at, CAST(ts AS DATE) AS day
FROM plate_reads
"""
