"""Joins of reads and passage records with the section list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadflow.operators.sections import distinct_sections, section_endpoints, sized_broadcast


def match_sections(reads: DataFrame, road_sections: DataFrame) -> DataFrame:
    """Each read once per section it starts or ends.

    An interior gate gives two rows, a fork gate three, a chain end one. A read
    at a gate of no section (or with no gate) keeps one row whose
    entry_gate, exit_gate and length_km are NULL. Works on batch and streaming
    reads alike (a stream-static left join).
    """
    endpoints = sized_broadcast(section_endpoints(road_sections))
    return reads.join(endpoints, on="gate", how="left").select(
        *[c for c in reads.columns], "entry_gate", "exit_gate", "length_km"
    )


def attach_length(passages: DataFrame, road_sections: DataFrame) -> DataFrame:
    """Add `section_length_km` by matching both gates of the section.

    Matching on both gates means a fork gate never duplicates a record; a
    record with no matching section keeps one row with a NULL length.
    """
    sections = sized_broadcast(
        distinct_sections(road_sections).withColumnRenamed("length_km", "section_length_km")
    )
    return passages.join(sections, on=["entry_gate", "exit_gate"], how="left").select(
        *passages.columns, "section_length_km"
    )
