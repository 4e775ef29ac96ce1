"""Final state of each streaming job, computed in batch over the whole table.

A stream's result depends on when records arrive; its final state does not
depend on micro-batch sizes once lateness is fixed per record. These
functions apply the watermark record by record (the largest event time of
records that arrived strictly earlier, minus the delay; a record before it
is late and dropped) and then run the same aggregation as the stream. The
streaming tests check the real streams against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.speed import speed_kmh, travel_seconds
from roadflow.operators.lateness import drop_late
from roadflow.operators.matching import match_sections
from roadflow.operators.records import PASSAGE_KEY, RECORD_ORDER, decode_detections, good_passages
from roadflow.operators.reads import unique_reads
from roadflow.operators.windows import windowed_passages
from roadflow.sources.tables import (
    read_passage_messages,
    read_plate_reads,
    read_read_messages,
    read_road_sections,
)

DELAY_S = 20 * 60
FLOW_WINDOW = "10 minutes"


def live_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window passages from the detection topic, late records dropped."""
    decoded = decode_detections(read_read_messages(spark, tables_dir))
    good = decoded.filter(~F.col("corrupt") & F.col("ts").isNotNull())
    kept = drop_late(good, "ts", "msg_time", DELAY_S)
    return windowed_passages(match_sections(kept, read_road_sections(spark, tables_dir)))


def _gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return good_passages(read_passage_messages(spark, tables_dir)).filter(
        F.col("entry_gate").isNotNull() & F.col("exit_gate").isNotNull()
    )


def _first_copies(rows: DataFrame) -> DataFrame:
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    payload = F.struct("length_km", "sightings", "msg_time")
    return rows.groupBy(*PASSAGE_KEY).agg(F.min_by(payload, order).alias("_f")).select(
        *PASSAGE_KEY, "_f.length_km", "_f.sightings", "_f.msg_time"
    )


def live_section_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traversals and distinct plates per section and tumbling 10-minute arrival window."""
    kept = drop_late(_gated(spark, tables_dir), "arrived_at", "msg_time", DELAY_S)
    traversals = _first_copies(kept.filter(F.col("sightings") == 2)).filter(F.col("arrived_at").isNotNull())
    return traversals.groupBy(F.window("arrived_at", FLOW_WINDOW).alias("w"), "entry_gate", "exit_gate").agg(
        F.count(F.lit(1)).alias("traversals"), F.countDistinct("plate").alias("plates")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "entry_gate", "exit_gate", "traversals", "plates")


def live_speeding_alerts(spark: SparkSession, tables_dir: str, limit_kmh: float = 130.0) -> DataFrame:
    """Every distinct traversal faster than the limit (no lateness drop)."""
    rows = _gated(spark, tables_dir).filter((F.col("sightings") == 2) & F.col("length_km").isNotNull())
    distinct = _first_copies(rows)
    travel = travel_seconds("departed_at", "arrived_at")
    return distinct.select(
        *PASSAGE_KEY, travel.alias("travel_s"), speed_kmh("length_km", travel).alias("speed_kmh")
    ).filter(F.col("speed_kmh") > F.lit(limit_kmh))


def live_gate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads and distinct plates per gate, lane and tumbling 10-minute detection window."""
    # Every read moves the watermark; only located reads are counted.
    kept = drop_late(unique_reads(read_plate_reads(spark, tables_dir)), "ts", "received_at", DELAY_S).filter(
        F.col("ts").isNotNull() & F.col("gate").isNotNull()
    )
    return kept.groupBy(F.window("ts", FLOW_WINDOW).alias("w"), "gate", "lane").agg(
        F.count(F.lit(1)).alias("reads"), F.countDistinct("plate").alias("plates")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "gate", "lane", "reads", "plates")


def stream_dedup_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads once per read_id, late reads (by arrival order) dropped; NULL-time reads kept."""
    kept = drop_late(read_plate_reads(spark, tables_dir), "ts", "received_at", DELAY_S)
    return unique_reads(kept)


def ingest_read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good detection records once per distinct record, with day and first broker time."""
    decoded = decode_detections(read_read_messages(spark, tables_dir))
    good = decoded.filter(
        ~F.col("corrupt") & F.col("plate").isNotNull() & F.col("gate").isNotNull() & F.col("ts").isNotNull()
    )
    fields = ["plate", "gate", "lane", "ts", "country"]
    return good.groupBy(*fields).agg(F.min("msg_time").alias("first_msg_time")).select(
        *fields, F.to_date("ts").alias("day"), "first_msg_time"
    )
