"""Event-time watermarks computed in batch, exactly as a stream would see them.

A stream's watermark at a record is the largest event time among records
that arrived strictly before it, minus a delay. In batch we get it without
ordering the whole table on one task: first reduce to one row per distinct
arrival time (bounded by the seconds in the time span, not by the data
volume), take a running maximum over that small table, and join it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow.operators.sections import sized_broadcast
from roadflow.session import checkpointed

# Distinct arrival instants we are willing to broadcast (about 58 days of seconds).
MAX_BROADCAST_INSTANTS = 5_000_000


def with_watermark_column(
    df: DataFrame,
    event_col: str,
    arrival_col: str,
    delay_seconds: int,
    out: str = "watermark",
) -> DataFrame:
    """Add `out` = max(event_col) over rows with a strictly smaller arrival_col, minus the delay."""
    maxima = df.groupBy(arrival_col).agg(F.max(event_col).alias("_max_event"))
    before = Window.orderBy(arrival_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = maxima.select(
        arrival_col,
        (F.max("_max_event").over(before) - F.make_interval(secs=F.lit(delay_seconds))).alias(out),
    )
    # Written once to the shared checkpoint folder: the size check and the
    # join then read the small table instead of recomputing its input.
    marks = checkpointed(marks)
    joined = df.join(sized_broadcast(marks, MAX_BROADCAST_INSTANTS), arrival_col, "left")
    return joined.select(*df.columns, out)


def flag_late(df: DataFrame, event_col: str, watermark_col: str = "watermark", out: str = "late") -> DataFrame:
    """`out` is true when the event time is before the watermark; false when either is NULL."""
    return df.withColumn(out, F.coalesce(F.col(event_col) < F.col(watermark_col), F.lit(False)))


def drop_late(
    df: DataFrame, event_col: str, arrival_col: str, delay_seconds: int
) -> DataFrame:
    """Rows a stream with this watermark would keep (late rows removed)."""
    marked = flag_late(with_watermark_column(df, event_col, arrival_col, delay_seconds, "_wm"), event_col, "_wm", "_late")
    return marked.filter(~F.col("_late")).select(*df.columns)
