"""Camera reads: one row per read, copies counted, double reads, cleaning.

Re-sent copies share every column with the original, so "one row per
read_id" is a plain `distinct`: hash aggregates before and after one shuffle,
which filters pass on their way to the scan. read_id is close to unique, so
this shuffle never skews, whatever the plate distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


READ_COLUMNS = ["read_id", "plate", "gate", "lane", "ts", "country", "received_at"]


def unique_reads(reads: DataFrame) -> DataFrame:
    """One row per read_id (re-sent copies are identical, so any copy will do)."""
    return reads.distinct()


def reads_with_copies(reads: DataFrame) -> DataFrame:
    """One row per read_id with `copies`, the number of rows it had in the input."""
    return reads.groupBy("read_id").agg(
        *[F.first(c).alias(c) for c in READ_COLUMNS if c != "read_id"],
        F.count(F.lit(1)).alias("copies"),
    ).select(*READ_COLUMNS, "copies")
