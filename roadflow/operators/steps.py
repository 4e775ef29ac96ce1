"""Steps: two consecutive reads of one plate, and the section they traverse.

A step is the move between a plate's consecutive reads (ordered by ts, then
read_id). When its two gates are a section's entry and exit, in that order,
the step traverses the section and gets a travel time and a speed. Unlike
whole-input passages, steps keep every repeat drive of a section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.speed import step_speed_kmh, travel_seconds
from roadflow.operators.ordering import DEFAULT_BUCKET_SECONDS, with_previous
from roadflow.operators.sections import distinct_sections, sized_broadcast

STEP_CARRY = ["read_id", "gate", "ts", "lane", "country"]


def located_reads(unique: DataFrame) -> DataFrame:
    """Reads usable for steps: non-null ts and gate."""
    return unique.filter(F.col("ts").isNotNull() & F.col("gate").isNotNull())


def plate_steps(
    reads: DataFrame, bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS, extra_carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per read that has an earlier read of the same plate.

    Columns: the later read's columns plus prev_read_id, prev_gate, prev_ts,
    prev_lane, prev_country from the read before it.
    """
    carry = [c for c in STEP_CARRY if c in reads.columns] + list(extra_carry)
    with_prev = with_previous(
        reads, ["plate"], ["ts", "read_id"], carry, out="_prev", bucket_seconds=bucket_seconds
    )
    return with_prev.filter(F.col("_prev").isNotNull()).select(
        *reads.columns, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in carry]
    )


def section_steps(steps: DataFrame, road_sections: DataFrame) -> DataFrame:
    """Steps whose (previous gate, gate) is a section, with travel_s and speed_kmh.

    Columns: plate, entry_gate, exit_gate, length_km, departed_at, arrived_at,
    travel_s, speed_kmh, plus the later read's lane, country and read_id.
    """
    sections = sized_broadcast(
        distinct_sections(road_sections)
        .withColumnRenamed("entry_gate", "prev_gate")
        .withColumnRenamed("exit_gate", "gate")
    )
    joined = steps.join(sections, on=["prev_gate", "gate"], how="inner")
    extra = [c for c in ("read_id", "lane", "country", "trip_no", "prev_trip_no") if c in steps.columns]
    return joined.select(
        "plate",
        F.col("prev_gate").alias("entry_gate"),
        F.col("gate").alias("exit_gate"),
        "length_km",
        F.col("prev_ts").alias("departed_at"),
        F.col("ts").alias("arrived_at"),
        *extra,
    ).withColumn("travel_s", travel_seconds("departed_at", "arrived_at")).withColumn(
        "speed_kmh", step_speed_kmh("length_km", "travel_s")
    )
