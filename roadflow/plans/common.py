"""Shared first steps of the batch jobs: scan, one row per read, match sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from roadflow.operators.matching import match_sections
from roadflow.operators.ordering import dealt_by
from roadflow.operators.passages import plate_passages, traversals
from roadflow.operators.reads import unique_reads
from roadflow.sources.tables import read_plate_reads, read_road_sections


def reads_and_sections(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    # No job on passages, steps or trips needs the arrival time.
    return unique_reads(read_plate_reads(spark, tables_dir).drop("received_at")), read_road_sections(spark, tables_dir)


def matched_reads(spark: SparkSession, tables_dir: str, only: Column | None = None) -> DataFrame:
    """Each read once per section it starts or ends, all rows of a plate and section in one task.

    With `only`, other reads are left out. Copies are dropped after the one
    shuffle, which also serves all later steps by plate and section.
    """
    reads = read_plate_reads(spark, tables_dir)
    chosen = (reads if only is None else reads.filter(only)).select("read_id", "plate", "gate", "ts")
    matched = match_sections(chosen, read_road_sections(spark, tables_dir))
    return unique_reads(dealt_by(matched, ["plate", "entry_gate", "exit_gate"], reads))


def passages_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plate_passages(matched_reads(spark, tables_dir))


def traversals_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traversals(passages_of(spark, tables_dir))
