"""Streaming jobs: the same operators as the batch jobs, on unbounded input.

Each `*_stream` function turns a streaming DataFrame into the streaming
result; `run_*` functions wire it to a sink with a checkpoint. Late data is
bounded with event-time watermarks, so state is evicted once a window or
key can no longer change.

Spark rules shape the layout:
- analytic window functions are not allowed on streams, so "latest per
  plate" is a `max_by` aggregate;
- a distinct count is not a streaming aggregate, so "distinct plates per
  window" is two chained aggregations in append mode (per plate, then per
  window), which Spark supports since 3.4;
- a windowed aggregate cannot feed another aggregate in update mode, so the
  passage changelog is published to a topic (or files) and the speed and
  presence jobs read it back, as separate queries;
- "the next read of the same plate" is an analytic function as well, so
  traversals are found in each micro-batch, together with the reads that
  earlier ones left open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.fs import make_dirs
from roadflow.functions.speed import rounded_speed_kmh, speed_kmh, step_speed_kmh, travel_seconds
from roadflow.operators.limits import over_limit
from roadflow.operators.matching import match_sections
from roadflow.operators.records import (
    PASSAGE_KEY,
    decode_detections,
    decode_passages,
    encode_passage_value,
    encode_fields,
    render_ts,
)
from roadflow.operators.sections import distinct_sections, sized_broadcast
from roadflow.operators.windows import windowed_passages, with_presence
from roadflow.streaming import sinks, topic_log

DELAY = "20 minutes"
SIZE = "20 minutes"
SLIDE = "10 minutes"
FLOW_WINDOW = "10 minutes"

# Writes one micro-batch, given its rows and its number; `sinks.topic_writer` publishes to a topic.
BatchWriter = Callable[[DataFrame, int], None]


# -- detections to passages ------------------------------------------------

def with_lateness(stream: DataFrame, column: str, delay: str = DELAY) -> DataFrame:
    """Bound state and drop late rows: a watermark of `delay` on event-time `column`."""
    return stream.withWatermark(column, delay)


def with_emitted_at(df: DataFrame) -> DataFrame:
    """Stamp rows with the processing time of the micro-batch that emits them."""
    return df.withColumn("emitted_at", F.current_timestamp())


def detection_stream(records: DataFrame, delay: str = DELAY) -> DataFrame:
    """Decoded, usable detections with a watermark on detection time."""
    decoded = decode_detections(records)
    good = decoded.filter(~F.col("corrupt") & F.col("ts").isNotNull()).drop("corrupt")
    return with_lateness(good, "ts", delay)


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records that do not decode, with their partition and offset, for a quarantine sink."""
    decoded = decode_detections(records, keep=["kafka_partition", "msg_offset", "msg_time", "value"])
    return decoded.filter(F.col("corrupt")).select("kafka_partition", "msg_offset", "msg_time", "value")


def passage_stream(records: DataFrame, road_sections: DataFrame, delay: str = DELAY,
                   size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Per window, plate and section: first and last sighting and count (update mode)."""
    matched = match_sections(detection_stream(records, delay), road_sections)
    return windowed_passages(matched, size, slide)


def passage_records(passages: DataFrame) -> DataFrame:
    """Changed passages with their passage record as `value` (key = micro-batch id, added by the sink)."""
    return passages.withColumn("value", encode_passage_value())


def publisher(writer: BatchWriter | None, out_path: str, changes_path: str | None, whole: bool = False) -> BatchWriter:
    """The given writer, or record files at `out_path`; also keeps a change table if it has a path."""
    publish = writer or sinks.record_file_writer(out_path)
    return sinks.keeping_changes(publish, changes_path, whole) if changes_path else publish


def run_live_passages(records: DataFrame, road_sections: DataFrame, out_path: str, quarantine_path: str,
                      checkpoint: str, available_now: bool = False, writer: BatchWriter | None = None,
                      changes_path: str | None = None) -> list[StreamingQuery]:
    """Publish passage updates, as record files unless another `writer` is given, and quarantine undecodable records.

    With `changes_path`, every changed passage is also added to a table there,
    with its window; `sinks.current_rows` gives the newest state.
    """
    passages = passage_records(passage_stream(records, road_sections))
    main = sinks.start(passages, publisher(writer, out_path, changes_path), checkpoint + "/passages",
                       output_mode="update", available_now=available_now)
    bad = sinks.start(quarantined_records(records), sinks.batch_folder_writer(quarantine_path),
                      checkpoint + "/quarantine", output_mode="append", available_now=available_now)
    return [main, bad]


# -- passage records to speeds, presence, flow and alerts -------------------

def good_passage_stream(records: DataFrame) -> DataFrame:
    decoded = decode_passages(records)
    return decoded.filter(
        ~F.col("corrupt") & F.col("entry_gate").isNotNull() & F.col("exit_gate").isNotNull()
    ).drop("corrupt")


def latest_travel_time_stream(records: DataFrame, delay: str | None = None) -> DataFrame:
    """Per plate, its latest distinct traversal with travel time and rounded speed.

    State is one row for each plate: copies of a traversal cannot change which
    one is the latest, so they need no state of their own. Of copies with
    different lengths the longest counts. With `delay`, traversals older than
    the watermark are dropped.
    """
    rows = good_passage_stream(records).filter(F.col("sightings") == 2)
    if delay:
        rows = rows.withWatermark("arrived_at", delay).dropDuplicates([*PASSAGE_KEY, "length_km"])
    travel = travel_seconds("departed_at", "arrived_at")
    payload = F.struct("arrived_at", "entry_gate", "exit_gate", travel.alias("travel_s"),
                       rounded_speed_kmh("length_km", travel).alias("speed_kmh"))
    order = F.struct("departed_at", "arrived_at", "entry_gate", "exit_gate", "length_km")
    return rows.groupBy("plate").agg(F.max_by(payload, order).alias("_l")).select(
        "plate", "_l.arrived_at", "_l.entry_gate", "_l.exit_gate", "_l.travel_s", "_l.speed_kmh"
    )


def speed_records(latest: DataFrame) -> DataFrame:
    """Latest traversals with lag_s measured at processing time and their speed record."""
    lag = F.unix_seconds(F.current_timestamp()) - F.unix_seconds("arrived_at")
    return latest.withColumn("lag_s", lag).select(
        "*", encode_fields(
            F.col("plate").cast("string"), render_ts("arrived_at"),
            F.col("entry_gate").cast("string"), F.col("exit_gate").cast("string"),
            F.col("travel_s").cast("string"), F.col("speed_kmh").cast("string"), F.col("lag_s").cast("string"),
        ).alias("value"),
    )


def presence_stream(records: DataFrame, delay: str = DELAY, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Net presence per section and sliding arrival window (+1 lone sighting, -1 traversal)."""
    rows = with_lateness(good_passage_stream(records), "arrived_at", delay).dropDuplicates(PASSAGE_KEY)
    return (
        with_presence(rows.filter(F.col("arrived_at").isNotNull()))
        .groupBy(F.window("arrived_at", size, slide).alias("w"), "entry_gate", "exit_gate")
        .agg(F.sum("presence").cast("long").alias("net_presence"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "entry_gate", "exit_gate", "net_presence")
    )


def presence_records(presence: DataFrame) -> DataFrame:
    """Presence stamped with processing time, with its record, which keeps the window bounds."""
    return with_emitted_at(presence).select(
        "*", encode_fields(
            F.col("entry_gate").cast("string"), F.col("exit_gate").cast("string"),
            F.col("net_presence").cast("string"), render_ts("emitted_at"),
            render_ts("window_start"), render_ts("window_end"),
        ).alias("value")
    )


def section_flow_stream(records: DataFrame, delay: str = DELAY, window: str = FLOW_WINDOW) -> DataFrame:
    """Traversals and distinct plates per section and tumbling arrival window (append mode)."""
    rows = (
        good_passage_stream(records)
        .withWatermark("arrived_at", delay)
        .filter(F.col("sightings") == 2)
        .dropDuplicates(PASSAGE_KEY)
    )
    per_plate = rows.groupBy(F.window("arrived_at", window).alias("window"), "entry_gate", "exit_gate", "plate").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_plate.groupBy("window", "entry_gate", "exit_gate").agg(
        F.sum("n").alias("traversals"), F.count(F.lit(1)).alias("plates")
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "entry_gate", "exit_gate", "traversals", "plates",
    )


def traversal_speed_stream(records: DataFrame) -> DataFrame:
    """Every traversal of a section of known length, with its speed."""
    rows = good_passage_stream(records).filter(
        (F.col("sightings") == 2) & F.col("length_km").isNotNull()
    )
    travel = travel_seconds("departed_at", "arrived_at")
    return rows.select(
        *PASSAGE_KEY, "length_km", travel.alias("travel_s"), speed_kmh("length_km", travel).alias("speed_kmh")
    )


def speeding_stream(records: DataFrame, limit_kmh: float = 130.0) -> DataFrame:
    """Traversals faster than `limit_kmh` (stateless; the sink keeps each alert once)."""
    return traversal_speed_stream(records).filter(F.col("speed_kmh") > F.lit(limit_kmh)).drop("length_km")


# -- plate reads ------------------------------------------------------------

def dedup_read_stream(reads: DataFrame, delay: str = DELAY) -> DataFrame:
    """Reads once per read_id, dedup state evicted by a watermark on detection time."""
    return reads.withWatermark("ts", delay).dropDuplicates(["read_id", "ts"])


def gate_count_stream(reads: DataFrame, delay: str = DELAY, window: str = FLOW_WINDOW) -> DataFrame:
    """Reads and distinct plates per gate, lane and tumbling window of detection time (append mode)."""
    # Spark filters before it notes event times, so only located reads move the watermark.
    rows = (
        with_lateness(reads, "ts", delay)
        .filter(F.col("ts").isNotNull() & F.col("gate").isNotNull())
        .dropDuplicates(["read_id", "ts"])
    )
    per_plate = rows.groupBy(F.window("ts", window).alias("window"), "gate", "lane", "plate").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_plate.groupBy("window", "gate", "lane").agg(
        F.sum("n").alias("reads"), F.count(F.lit(1)).alias("plates")
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "gate", "lane", "reads", "plates",
    )


OPEN_READS = "read_id long, plate long, gate int, ts timestamp"
TRAVERSALS = ("entry_read_id long, exit_read_id long, plate long, entry_gate int, exit_gate int, length_km double, "
              "departed_at timestamp, arrived_at timestamp, travel_s long, speed_kmh double")


def next_gate_traversals(reads: DataFrame, road_sections: DataFrame, max_travel: str = "2 hours") -> DataFrame:
    """Every traversal of a section: a read at its entry gate whose next read at either gate is at the exit gate.

    Slow drives of up to `max_travel` are found as well. Copies of a read
    follow each other, and only the last one is followed by another read.
    """
    gates = road_sections.select("entry_gate", "exit_gate", F.lit(None).cast("double").alias("length_km"))
    matched = match_sections(reads.repartition("plate"), gates).filter("entry_gate IS NOT NULL")
    following = F.lead(F.struct("ts", "read_id", "gate")).over(Window.partitionBy("plate", "entry_gate", "exit_gate").orderBy("ts", "read_id"))
    found = matched.drop("length_km").withColumn("next", following).filter(
        f"gate = entry_gate AND next.gate = exit_gate AND next.read_id != read_id AND next.ts <= ts + INTERVAL {max_travel}")
    return found.join(sized_broadcast(distinct_sections(road_sections)), ["entry_gate", "exit_gate"]).select(
        F.col("read_id").alias("entry_read_id"), F.col("next.read_id").alias("exit_read_id"), "plate", "entry_gate", "exit_gate",
        "length_km", F.col("ts").alias("departed_at"), F.col("next.ts").alias("arrived_at"),
    ).withColumn("travel_s", travel_seconds("departed_at", "arrived_at")).withColumn("speed_kmh", step_speed_kmh("length_km", "travel_s"))


def traversal_writer(road_sections: DataFrame, table_path: str, open_path: str, max_travel: str = "2 hours",
                     delay: str = DELAY) -> BatchWriter:
    """A batch writer that appends each traversal of a real plate to a table, once no read in time can change it.

    A read is late, and left out, if it lies `delay` or more behind the latest
    one of all earlier batches. Reads that may still belong to a traversal are
    kept under `open_path` for the next batch: those of the last `max_travel`
    and `delay`, however long the stream runs. Two folders take turns, so a
    batch that runs again finds what the one before it left.
    """
    append = sinks.batch_folder_writer(table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = (f"{open_path}/{n % 2}" for n in (batch_id + 1, batch_id))
        make_dirs(spark, before)
        held = spark.read.schema(OPEN_READS).parquet(before)
        usable = batch.select("read_id", "plate", "gate", "ts").filter("ts IS NOT NULL AND gate IS NOT NULL AND plate != 0")
        # The latest read is always among those kept.
        newest = lambda df: df.agg(F.max(F.unix_micros("ts"))).first()[0]
        earlier, latest = newest(held), newest(usable)
        settled = lambda micros: F.timestamp_micros(F.lit(micros).cast("long")) - F.expr(f"INTERVAL {delay}")
        if earlier is not None:
            usable, latest = usable.filter(F.col("ts") > settled(earlier)), max(earlier, latest or earlier)
        reads = held.unionByName(usable)
        done = next_gate_traversals(reads, road_sections, max_travel).filter(F.col("arrived_at") <= settled(latest))
        append(done if earlier is None else done.filter(F.col("arrived_at") > settled(earlier)), batch_id)
        reads.filter(F.col("ts") >= settled(latest) - F.expr(f"INTERVAL {max_travel}")).write.mode("overwrite").parquet(after)
    return write


INGEST_KEY = ["plate", "gate", "lane", "ts", "country"]


def ingest_stream(records: DataFrame) -> DataFrame:
    """Good detections with their day and broker time; copies are left to the sink, which has no lateness limit."""
    decoded = decode_detections(records)
    good = decoded.filter(
        ~F.col("corrupt") & F.col("plate").isNotNull() & F.col("gate").isNotNull() & F.col("ts").isNotNull()
    )
    return good.select(*INGEST_KEY, F.to_date("ts").alias("day"), F.col("msg_time").alias("first_msg_time"))


# -- running the jobs ---------------------------------------------------------

def run_preview(records: DataFrame, checkpoint: str, rows: int = 20, available_now: bool = False) -> StreamingQuery:
    """Smoke job: decode the detection topic and print each micro-batch."""
    return sinks.start(decode_detections(records), sinks.preview_writer(rows), checkpoint,
                       output_mode="append", available_now=available_now)


def run_latest_travel_times(records: DataFrame, out_path: str, checkpoint: str, delay: str | None = None,
                            available_now: bool = False, writer: BatchWriter | None = None,
                            changes_path: str | None = None) -> StreamingQuery:
    """Publish changed plates' latest travel times as speed records (update mode)."""
    out = speed_records(latest_travel_time_stream(records, delay))
    return sinks.start(out, publisher(writer, out_path, changes_path), checkpoint,
                       output_mode="update", available_now=available_now)


def run_section_presence(records: DataFrame, out_path: str, checkpoint: str, complete: bool = True,
                         available_now: bool = False, writer: BatchWriter | None = None,
                         changes_path: str | None = None) -> StreamingQuery:
    """Publish net presence per section and window: the whole table each trigger, or only changes."""
    out = presence_records(presence_stream(records))
    return sinks.start(out, publisher(writer, out_path, changes_path, complete), checkpoint,
                       output_mode="complete" if complete else "update", available_now=available_now)


def run_section_flow(records: DataFrame, table_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append finished tumbling windows of section flow to a table."""
    return sinks.start(section_flow_stream(records), sinks.batch_folder_writer(table_path), checkpoint,
                       output_mode="append", available_now=available_now)


def run_speeding_alerts(records: DataFrame, table_path: str, checkpoint: str, limit_kmh: float = 130.0,
                        available_now: bool = False, section_limits: DataFrame | None = None) -> StreamingQuery:
    """Append each speeding traversal to the alert table exactly once.

    With `section_limits`, each section has its own limit and `limit_kmh` holds for the others.
    """
    if section_limits is None:
        alerts, key = speeding_stream(records, limit_kmh), PASSAGE_KEY
    else:
        alerts, key = over_limit(traversal_speed_stream(records), section_limits, int(limit_kmh)), [*PASSAGE_KEY, "length_km"]
    alerts = alerts.withColumn("day", F.to_date("departed_at"))
    writer = sinks.keyed_append_writer(table_path, key, partition_by=["day"])
    return sinks.start(alerts, writer, checkpoint, output_mode="append", available_now=available_now)


def run_dedup_reads(reads: DataFrame, table_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each read once to a table partitioned by day of detection."""
    out = dedup_read_stream(reads).withColumn("day", F.to_date("ts"))
    return sinks.start(out, sinks.batch_folder_writer(table_path, ["day"]), checkpoint,
                       output_mode="append", available_now=available_now)


def run_gate_counts(reads: DataFrame, table_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append finished 10-minute windows of reads per gate and lane to a table."""
    return sinks.start(gate_count_stream(reads), sinks.batch_folder_writer(table_path), checkpoint,
                       output_mode="append", available_now=available_now)


def run_traversals(reads: DataFrame, road_sections: DataFrame, table_path: str, checkpoint: str,
                   available_now: bool = False, max_travel: str = "2 hours") -> StreamingQuery:
    """Append every section traversal to a table, once."""
    writer = traversal_writer(road_sections, table_path, f"{checkpoint}/open", max_travel)
    return sinks.start(reads, writer, f"{checkpoint}/query", output_mode="append", available_now=available_now)


def run_ingest(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
               available_now: bool = False) -> list[StreamingQuery]:
    """Ingest detections into a day-partitioned table; quarantine records that do not decode."""
    good = sinks.start(ingest_stream(records), sinks.keyed_append_writer(table_path, INGEST_KEY, ["day"], "first_msg_time"),
                       checkpoint + "/table", output_mode="append", available_now=available_now)
    bad = sinks.start(quarantined_records(records), sinks.batch_folder_writer(quarantine_path),
                      checkpoint + "/quarantine", output_mode="append", available_now=available_now)
    return [good, bad]


def run_pipeline(spark, detection_records: DataFrame, road_sections: DataFrame, root: str,
                 available_now: bool = False) -> list[StreamingQuery]:
    """Detections to passage records, and passage records to speeds and presence.

    Three queries linked by a file-based passage topic under `root`, as the
    windowed passage changelog cannot feed another aggregation inside one
    update-mode query. With `available_now` each stage drains before the
    next one starts.
    """
    topic = f"{root}/topics/passages"
    queries = run_live_passages(detection_records, road_sections, topic, f"{root}/quarantine",
                                f"{root}/checkpoints/passages", available_now=available_now, writer=topic_log.writer(topic))
    if available_now:
        for q in queries:
            q.awaitTermination()
    speeds = run_latest_travel_times(topic_log.follow(spark, topic), f"{root}/topics/speeds", f"{root}/checkpoints/speeds",
                                     available_now=available_now, changes_path=f"{root}/tables/speeds",
                                     writer=topic_log.writer(f"{root}/topics/speeds"))
    presence = run_section_presence(topic_log.follow(spark, topic), f"{root}/topics/presence",
                                    f"{root}/checkpoints/presence", available_now=available_now,
                                    changes_path=f"{root}/tables/presence", writer=topic_log.writer(f"{root}/topics/presence"))
    return queries + [speeds, presence]
