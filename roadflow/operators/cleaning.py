"""Time normalisation of detections: strip and re-attach dates, rebase a history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.timeparse import combine_day_time


def strip_dates(reads: DataFrame) -> DataFrame:
    """Split ts into its UTC day and an 'HH:mm:ss' time of day."""
    return reads.select(
        "read_id", "plate", "gate", "lane",
        F.to_date("ts").alias("day"),
        F.date_format("ts", "HH:mm:ss").alias("time_of_day"),
        "country",
    )


def attach_date(df: DataFrame, day: str = "day", time_text: str = "time_text", out: str = "ts") -> DataFrame:
    """Add `out` = `day` plus an H:m:s time of day (one or two digits per part), in UTC.

    NULL when the time does not parse or is out of range. A time always
    belongs to its own row's day: no midnight rollover is guessed.
    """
    return df.withColumn(out, combine_day_time(day, time_text))


def rebase_history(reads: DataFrame, start: datetime | str = "2030-01-01 00:00:00") -> DataFrame:
    """Shift ts and received_at so the earliest ts becomes `start`, keeping every gap.

    The earliest ts is one scalar aggregate; the shift itself is a narrow
    projection, so the history keeps its partitioning and order.
    """
    t_min = reads.agg(F.min(F.unix_seconds("ts")).alias("t")).first()["t"]
    start_ts = F.unix_seconds(F.lit(str(start)).cast("timestamp"))
    if t_min is None:
        shift = F.lit(None).cast("long")
    else:
        shift = start_ts - F.lit(int(t_min))
    return reads.select(
        "read_id", "plate", "gate", "lane",
        F.timestamp_seconds(F.unix_seconds("ts") + shift).alias("ts"),
        "country",
        F.timestamp_seconds(F.unix_seconds("received_at") + shift).alias("received_at"),
    )
