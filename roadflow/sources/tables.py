"""Scans of the input tables with fixed schemas.

`tables_dir` is a folder holding one Parquet dataset per table
(`<tables_dir>/<name>.parquet`). Scans are lazy: projections and filters the
caller adds later are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import TABLES
from roadflow.session import prepare_session


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its fixed schema (no inference)."""
    prepare_session(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_plate_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plate_reads")


def read_road_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "road_sections")


def read_section_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "section_limits")


def read_read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection records, spread over all cores: decoding text is CPU-bound."""
    return spread(read_table(spark, tables_dir, "read_messages"))


def read_passage_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passage records, spread over all cores: decoding text is CPU-bound."""
    return spread(read_table(spark, tables_dir, "passage_messages"))


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy parsing when a scan yields too few splits.

    A large table scans into thousands of splits and is returned as is; a
    file stored as one row group scans into a single split, which would
    leave one task to parse every line.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Remote client sessions expose neither; leave the plan as it is.
        return df
    return df if partitions >= cores else df.repartition(cores)
