"""Runs of successive gates that many trips share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import checkpointed

# Lengths of runs that one pass over the paths counts.
LENGTHS = 8


def _runs(path: Column, first: int) -> Column:
    """All distinct runs of `first` to `first + LENGTHS - 1` elements of an array."""
    def of(size: int) -> Column:
        return F.when(F.size(path) >= size, F.transform(F.sequence(F.lit(1), F.size(path) - size + 1), lambda i: F.slice(path, i, size))).otherwise(F.array())
    return F.array_distinct(F.concat(*[of(size) for size in range(first, first + LENGTHS)]))


def common_runs(paths: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Every run of two or more gates (`route`) that at least `min_percent` % of the paths contain.

    `paths` has one array `path` for each trip; empty ones don't count. There are
    far fewer different paths than trips, so equal ones are counted first. Each
    pass looks for runs of a few more lengths; as every part of a common run is
    common too, the search ends when none of the longest runs is.
    """
    different = checkpointed(paths.where(F.size("path") > 0).groupBy("path").agg(F.count(F.lit(1)).alias("trips")))
    total = different.agg(F.sum("trips")).first()[0] or 0
    found, first = [], 2
    while True:
        runs = different.where(F.size("path") >= first).select("trips", F.explode(_runs(F.col("path"), first)).alias("route"))
        common = checkpointed(runs.groupBy("route").agg(F.sum("trips").alias("trips")).where(F.col("trips") * 100 >= min_percent * total))
        found.append(common)
        first += LENGTHS
        if common.where(F.size("route") == first - 1).isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select("route", "trips", (F.col("trips") / total).alias("share"))
