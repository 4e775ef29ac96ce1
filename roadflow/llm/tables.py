"""Scans of the text tables and small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.sources.tables import table_path

BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read_texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one of the text tables (documents, labels, benchmark, pages)."""
    return spark.read.parquet(table_path(tables_dir, name))


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python workers BATCH_BYTES at a time, unless the session has a limit of its own.

    Spark counts on 64 MB a batch. Each running task holds that several times, in the
    executor and in its Python worker, which keeps the memory for later tasks.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


def spare_name(name: str, columns: list[str]) -> str:
    """`name`, with as many underscores in front as it takes to differ from all columns."""
    while name.lower() in {c.lower() for c in columns}:
        name = "_" + name
    return name


def fold(key: str, folds: int) -> Column:
    """A stable fold number from a row's key: crc32 of the key as text, modulo `folds`."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
