"""File-system checks through Spark's Hadoop configuration (works for any URI)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def partition_filter(column: str, values: list) -> "Column":
    """A filter keeping only the given partition values (NULL included when listed).

    Built from literal values, so Spark prunes whole partition folders
    before reading any file.
    """
    from pyspark.sql import functions as F

    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create `path` (and parents) on its file system if missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
