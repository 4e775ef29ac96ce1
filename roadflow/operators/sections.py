"""The section list: validation, distinct sections, gate endpoints, chains.

The section list describes the road network, so it is tiny (tens of rows) and
does not grow with traffic. Jobs still check its size before broadcasting it
and fall back to a shuffle join when it is larger than expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest section table we send whole to every executor.
MAX_BROADCAST_SECTIONS = 100_000


# A plan whose own size statistic is below this is broadcast without counting.
SMALL_PLAN_BYTES = 1 << 20


def plan_size_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for `df` (file sizes for scans), without running a job.

    None when the plan is not reachable from Python (a remote client session).
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except AttributeError:
        return None
    return int(size if isinstance(size, int) else size.toString())


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_SECTIONS) -> DataFrame:
    """Mark `df` for broadcast when it is provably small; otherwise leave the join to Catalyst.

    Proof is either the plan's size statistic (a scan of a file of a few
    kilobytes) or, when that estimate is large or unknown, a row count
    capped at `max_rows + 1`. Beyond the bound the join stays a shuffle join.
    """
    estimate = plan_size_bytes(df)
    if estimate is not None and estimate <= SMALL_PLAN_BYTES:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def load_sections(road_sections: DataFrame) -> DataFrame:
    """Validated section table: one row per distinct (entry, exit, length, road).

    `valid` is false for a missing or non-positive length, an entry gate equal
    to its exit gate, or a gate pair listed with two different lengths.
    `fork` is true when another section starts at the same gate. Invalid rows
    are kept so that they can be reported.
    """
    rows = road_sections.select("entry_gate", "exit_gate", "length_km", "road").distinct()
    pair = Window.partitionBy("entry_gate", "exit_gate")
    entry = Window.partitionBy("entry_gate")
    return (
        rows.withColumn("_lengths", F.size(F.collect_set("length_km").over(pair)))
        .withColumn("_pairs", F.size(F.collect_set(F.col("exit_gate")).over(entry)))
        .select(
            "entry_gate",
            "exit_gate",
            "length_km",
            "road",
            (
                F.col("length_km").isNotNull()
                & (F.col("length_km") > 0)
                & (F.col("entry_gate") != F.col("exit_gate"))
                & (F.col("_lengths") <= 1)
            ).alias("valid"),
            (F.col("_pairs") > 1).alias("fork"),
        )
    )


def invalid_sections(road_sections: DataFrame) -> DataFrame:
    """The rows of `load_sections` that jobs should not trust, for reporting."""
    return load_sections(road_sections).filter(~F.col("valid"))


def distinct_sections(road_sections: DataFrame) -> DataFrame:
    """Distinct (entry_gate, exit_gate, length_km): the sections reads are matched to."""
    return road_sections.select("entry_gate", "exit_gate", "length_km").distinct()


def section_endpoints(road_sections: DataFrame) -> DataFrame:
    """One row per (gate, section) where the gate starts or ends the section.

    Matching a read's gate against this table is an equi-join, which Spark
    runs as a broadcast hash join, instead of the `gate = entry OR gate = exit`
    theta join that would need a nested loop.
    """
    sections = distinct_sections(road_sections)
    return (
        sections.select(
            F.explode(F.array_distinct(F.array("entry_gate", "exit_gate"))).alias("gate"),
            "entry_gate",
            "exit_gate",
            "length_km",
        )
        .filter(F.col("gate").isNotNull())
        .distinct()
    )


def section_gates(road_sections: DataFrame) -> DataFrame:
    """Every gate that starts or ends some section."""
    return (
        road_sections.select(F.explode(F.array("entry_gate", "exit_gate")).alias("gate"))
        .filter(F.col("gate").isNotNull())
        .distinct()
    )


def gate_roads(road_sections: DataFrame) -> DataFrame:
    """(gate, road) pairs: a gate belongs to every road one of whose sections it bounds."""
    return (
        road_sections.select(F.explode(F.array("entry_gate", "exit_gate")).alias("gate"), "road")
        .filter(F.col("gate").isNotNull())
        .distinct()
    )
