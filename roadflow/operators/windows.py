"""Sliding-window passages and what the streaming jobs derive from them.

Windows are [s, s + size) with s every `slide` from the epoch (UTC), as
produced by Spark's `window()`. A read falls in every window containing its
time, so with 20-minute windows sliding by 10 minutes each read appears in
two windows, and two reads pair up only if some window holds both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.ordering import DEFAULT_BUCKET_SECONDS, with_running
from roadflow.operators.passages import LATEST_ORDER

SIZE = "20 minutes"
SLIDE = "10 minutes"
PASSAGE_GROUP = ["window_start", "plate", "entry_gate", "exit_gate"]
PASSAGE_KEY = ["plate", "entry_gate", "exit_gate", "departed_at", "arrived_at"]


def with_windows(rows: DataFrame, size: str, slide: str) -> DataFrame:
    """Each row once for every window that holds its `ts`, with `window_start` and `window_end`.

    For tables. Rows stay in their task, so those dealt by plate and section can
    be grouped in their windows without a shuffle; with `window()`, which streams
    need, Spark loses track of how rows are dealt.
    """
    at = F.unix_micros("ts")
    length, step = (F.unix_micros(F.timestamp_micros(F.lit(0).cast("long")) + F.expr(f"INTERVAL {span}")) for span in (size, slide))
    last = at - F.pmod(at, step)
    first = last - F.floor((last + length - at - 1) / step) * step
    each = rows.withColumn("_start", F.explode(F.sequence(first, last, step)))
    return each.withColumns({"window_start": F.timestamp_micros("_start"), "window_end": F.timestamp_micros(F.col("_start") + length)}).drop("_start")


def windowed_passages(matched: DataFrame, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Per window, plate and section: first and last sighting and count.

    `matched` is the output of `match_sections`; rows without a section or
    time are ignored. Works in batch and as a streaming aggregation.
    """
    rows = matched.filter(F.col("entry_gate").isNotNull() & F.col("ts").isNotNull())
    seen = [F.min("ts").alias("departed_at"), F.max("ts").alias("arrived_at"), F.count("ts").alias("sightings")]
    columns = ["window_start", "window_end", "plate", "entry_gate", "exit_gate", "length_km"]
    if rows.isStreaming:
        grouped = rows.groupBy(F.window("ts", size, slide).alias("w"), *columns[2:]).agg(*seen)
        return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *columns[2:], "departed_at", "arrived_at", "sightings")
    return with_windows(rows, size, slide).groupBy(*columns).agg(*seen)


def passage_updates(
    matched: DataFrame, size: str = SIZE, slide: str = SLIDE, bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """The changelog a stream emits when each read is processed on its own.

    For each read and each window and section it falls in: the passage of
    that window, plate and section over the reads up to and including it in
    (ts, read_id) order, as a running count and minimum. Groups are confined
    to one time window; those of plate 0 are split further by time, unless
    `bucket_seconds` is None.
    """
    rows = matched.filter(F.col("entry_gate").isNotNull() & F.col("ts").isNotNull())
    windowed = with_windows(rows.select("read_id", "plate", "entry_gate", "exit_gate", "length_km", "ts"), size, slide).withColumn("_one", F.lit(1))
    running = with_running(
        windowed, PASSAGE_GROUP, ["ts", "read_id"],
        {"sightings": ("sum", "_one"), "departed_at": ("min", "ts")},
        bucket_seconds=bucket_seconds,
    )
    return running.select(
        "read_id", "window_start", "window_end", "plate", "entry_gate", "exit_gate", "length_km",
        "departed_at", F.col("ts").alias("arrived_at"), F.col("sightings").cast("long").alias("sightings"),
    )


def with_presence(df: DataFrame) -> DataFrame:
    """presence = -1 for a traversal (exactly two sightings), +1 for anything else, NULL included."""
    return df.withColumn("presence", F.when(F.col("sightings") == 2, -1).otherwise(1))


def presence_from_updates(updates: DataFrame, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Net presence per section and arrival window from passage updates.

    Equal updates (same plate, section, departure and arrival) count once,
    the first in (ts, read_id) order of the read that made them; a
    traversal counts -1 and anything else +1.
    """
    order = F.struct("arrived_at", "read_id")
    first = updates.groupBy(*PASSAGE_KEY).agg(F.min_by("sightings", order).alias("sightings"))
    return (
        with_presence(first)
        .groupBy(F.window("arrived_at", size, slide).alias("w"), "entry_gate", "exit_gate")
        .agg(F.sum("presence").cast("long").alias("net_presence"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "entry_gate", "exit_gate", "net_presence")
    )


def windowed_vehicles_per_section(traversal_rows: DataFrame, size: str = SIZE, slide: str = SLIDE) -> DataFrame:
    """Per arrival window and section, plates whose latest traversal in the window it is."""
    order = F.struct(*[F.col(c) for c in LATEST_ORDER])
    per_plate = traversal_rows.groupBy(F.window("arrived_at", size, slide).alias("w"), "plate").agg(
        F.max_by(F.struct("entry_gate", "exit_gate"), order).alias("_s")
    )
    return per_plate.groupBy(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("_s.entry_gate").alias("entry_gate"), F.col("_s.exit_gate").alias("exit_gate"),
    ).agg(F.count(F.lit(1)).alias("vehicles"))
