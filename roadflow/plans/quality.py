"""Data-quality reports: double reads, misreads, failing cameras, lateness."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.speed import travel_seconds
from roadflow.functions.text import normalize_country
from roadflow.operators.lateness import flag_late, with_watermark_column
from roadflow.operators.ordering import with_previous
from roadflow.operators.reads import reads_with_copies, unique_reads
from roadflow.session import checkpointed, work_dir
from roadflow.sources.tables import read_plate_reads

DOUBLE_READ_SECONDS = 2
LATE_DELAY_SECONDS = 20 * 60


def find_double_reads(
    unique: DataFrame, max_gap_s: int = DOUBLE_READ_SECONDS
) -> DataFrame:
    """Reads of a real plate at most `max_gap_s` after the previous read of that plate at that gate."""
    located = unique.filter(
        F.col("gate").isNotNull() & F.col("ts").isNotNull() & (F.col("plate") != 0)
    )
    prev = with_previous(
        located, ["plate", "gate"], ["ts", "read_id"], ["read_id", "ts"], out="_prev", bucket_seconds=None
    )
    return prev.withColumn("gap_s", travel_seconds(F.col("_prev.ts"), F.col("ts"))).filter(
        F.col("_prev").isNotNull() & (F.col("gap_s") <= max_gap_s)
    ).select("read_id", F.col("_prev.read_id").alias("earlier_read_id"), "plate", "gate", "gap_s")


def double_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same plate read again at the same gate within two seconds under another read id."""
    reads = read_plate_reads(spark, tables_dir)
    return find_double_reads(unique_reads(reads))


DOUBLE_READS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads WHERE gate IS NOT NULL AND ts IS NOT NULL AND plate <> 0),
o AS (
  SELECT *, lag(read_id) OVER w AS earlier_read_id, lag(ts) OVER w AS prev_ts
  FROM r WINDOW w AS (PARTITION BY plate, gate ORDER BY ts, read_id)
)
SELECT read_id, earlier_read_id, plate, gate, CAST(epoch(ts) - epoch(prev_ts) AS BIGINT) AS gap_s
FROM o WHERE prev_ts IS NOT NULL AND epoch(ts) - epoch(prev_ts) <= 2
"""


def plate_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real plates read with two or more normalised country codes."""
    reads = unique_reads(read_plate_reads(spark, tables_dir)).filter(F.col("plate") != 0)
    known = reads.select("plate", normalize_country("country").alias("country")).filter(
        F.col("country").isNotNull()
    )
    return (
        known.groupBy("plate")
        .agg(F.array_sort(F.collect_set("country")).alias("countries"), F.count(F.lit(1)).alias("reads"))
        .filter(F.size("countries") >= 2)
    )


PLATE_COUNTRY_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads WHERE plate <> 0),
c AS (SELECT plate, nullif(upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '') AS country FROM r)
SELECT plate, list_sort(list(DISTINCT country)) AS countries, count(*) AS reads
FROM c WHERE country IS NOT NULL GROUP BY plate HAVING count(DISTINCT country) >= 2
"""


def read_quality_by_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gate and day: unreadable plates, missing lanes and countries, re-sent copies."""
    reads = reads_with_copies(read_plate_reads(spark, tables_dir)).filter(
        F.col("gate").isNotNull() & F.col("ts").isNotNull()
    )
    blank = F.col("country").isNull() | (F.regexp_replace("country", r"^\s+|\s+$", "") == "")
    return reads.groupBy("gate", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_if(F.col("plate") == 0).alias("unread"),
        F.count_if(F.col("lane").isNull()).alias("no_lane"),
        F.count_if(blank).alias("no_country"),
        F.sum(F.col("copies") - 1).alias("resent"),
    ).select(
        "gate", "day", "reads", "unread", (F.col("unread") / F.col("reads")).alias("unread_share"),
        "no_lane", "no_country", "resent",
    )


READ_QUALITY_BY_GATE_SQL = """
WITH c AS (SELECT read_id, count(*) AS copies FROM plate_reads GROUP BY read_id),
r AS (SELECT DISTINCT * FROM plate_reads WHERE gate IS NOT NULL AND ts IS NOT NULL)
SELECT gate, CAST(ts AS DATE) AS day, count(*) AS reads, count(*) FILTER (WHERE plate = 0) AS unread,
       (count(*) FILTER (WHERE plate = 0)) / count(*) AS unread_share,
       count(*) FILTER (WHERE lane IS NULL) AS no_lane,
       count(*) FILTER (WHERE country IS NULL OR regexp_replace(country, '^\\s+|\\s+$', '', 'g') = '') AS no_country,
       CAST(sum(copies - 1) AS BIGINT) AS resent
FROM r JOIN c USING (read_id) GROUP BY ALL
"""


def late_reads_report(spark: SparkSession, tables_dir: str, late_after_s: int = LATE_DELAY_SECONDS) -> DataFrame:
    """Per gate and day: reads, reads that reached the collector late, and the worst delay."""
    reads = unique_reads(read_plate_reads(spark, tables_dir)).filter(
        F.col("gate").isNotNull() & F.col("ts").isNotNull()
    )
    delay = travel_seconds("ts", "received_at")
    return reads.withColumn("_delay", delay).groupBy("gate", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_if(F.col("_delay") > late_after_s).alias("late_reads"),
        F.max("_delay").alias("max_delay_s"),
    )


LATE_READS_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads WHERE gate IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT *, CAST(epoch(received_at) - epoch(ts) AS BIGINT) AS delay_s FROM r)
SELECT gate, CAST(ts AS DATE) AS day, count(*) AS reads, count(*) FILTER (WHERE delay_s > 1200) AS late_reads,
       max(delay_s) AS max_delay_s
FROM d GROUP BY ALL
"""


def late_read_flags(reads: DataFrame, delay_seconds: int = LATE_DELAY_SECONDS) -> DataFrame:
    """Each read with the stream watermark at its arrival and whether it is late."""
    marked = with_watermark_column(reads, "ts", "received_at", delay_seconds)
    return flag_late(marked, "ts").select("read_id", "ts", "received_at", "watermark", "late")


def drop_late_reads(
    spark: SparkSession, tables_dir: str, delay_seconds: int = LATE_DELAY_SECONDS, late_path: str | None = None
) -> DataFrame:
    """Every read with its watermark (arrival order, 20-minute delay) and late flag.

    Late reads also go to a side output (`late_path`, by default a fresh
    folder under the shared checkpoint folder).
    """
    flags = late_read_flags(unique_reads(read_plate_reads(spark, tables_dir)), delay_seconds)
    flags = checkpointed(flags)
    write_late_reads(flags, late_path or os.path.join(work_dir(spark, "drop_late_reads"), "late"))
    return flags


def write_late_reads(flags: DataFrame, late_path: str) -> None:
    """Write the late reads of `flags` to a side output at `late_path`."""
    flags.filter("late").write.mode("overwrite").parquet(late_path)


DROP_LATE_READS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads),
m AS (SELECT received_at, max(ts) AS mx FROM r GROUP BY received_at),
w AS (
  SELECT received_at, max(mx) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 20 MINUTE AS watermark
  FROM m
)
SELECT read_id, timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at,
       timezone('UTC', watermark) AS watermark, coalesce(ts < watermark, false) AS late
FROM r JOIN w USING (received_at)
"""


def gate_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads, distinct plates and unreadable reads per gate and hour."""
    reads = unique_reads(read_plate_reads(spark, tables_dir)).filter(
        F.col("gate").isNotNull() & F.col("ts").isNotNull()
    )
    return reads.groupBy("gate", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("reads"),
        F.countDistinct("plate").alias("plates"),
        F.count_if(F.col("plate") == 0).alias("unread"),
    )


GATE_HOURLY_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM plate_reads WHERE gate IS NOT NULL AND ts IS NOT NULL)
SELECT gate, timezone('UTC', date_trunc('hour', ts)) AS hour, count(*) AS reads, count(DISTINCT plate) AS plates,
       count(*) FILTER (WHERE plate = 0) AS unread
FROM r GROUP BY ALL
"""

# Sketch precision for distinct plates: 2^16 registers, about 0.4% standard error.
PLATES_SKETCH_LG_K = 16


def plates_sketch_per_gate_day(reads: DataFrame, lg_k: int = PLATES_SKETCH_LG_K) -> DataFrame:
    """Per gate and day: exact distinct reads and a mergeable HLL sketch of plates.

    Sketches of several days or gates can be merged (`hll_union_agg`) for
    dashboards over long periods without rescanning the reads.
    """
    located = reads.filter(F.col("gate").isNotNull() & F.col("ts").isNotNull())
    # Copies go first, so that counting and sketching share one plain aggregate.
    unique = located.select("gate", F.to_date("ts").alias("day"), "read_id", "plate").distinct()
    return unique.groupBy("gate", "day").agg(
        F.count(F.lit(1)).alias("reads"),
        F.hll_sketch_agg("plate", lg_k).alias("plates_sketch"),
    )


def distinct_plates_per_gate_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gate and day: exact distinct reads and an estimate of distinct plates."""
    sketches = plates_sketch_per_gate_day(read_plate_reads(spark, tables_dir))
    return sketches.select("gate", "day", "reads", F.hll_sketch_estimate("plates_sketch").alias("plates"))


def distinct_plates_per_gate_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gate and ISO week (starting Monday): reads and estimated distinct plates.

    Built by merging the daily plate sketches of each gate (`hll_union_agg`),
    the way a dashboard rolls days up into longer periods without
    rescanning the reads. A plate seen on several days of the week counts once.
    """
    daily = plates_sketch_per_gate_day(read_plate_reads(spark, tables_dir))
    weekly = daily.groupBy("gate", F.date_trunc("week", "day").cast("date").alias("week")).agg(
        F.sum("reads").alias("reads"), F.hll_union_agg("plates_sketch").alias("_sketch")
    )
    return weekly.select("gate", "week", "reads", F.hll_sketch_estimate("_sketch").alias("plates"))


DISTINCT_PLATES_PER_GATE_WEEK_EXACT_SQL = """
WITH r AS (SELECT DISTINCT read_id, plate, gate, ts FROM plate_reads WHERE gate IS NOT NULL AND ts IS NOT NULL)
SELECT gate, CAST(date_trunc('week', ts) AS DATE) AS week, count(*) AS reads, count(DISTINCT plate) AS plates
FROM r GROUP BY ALL
"""
