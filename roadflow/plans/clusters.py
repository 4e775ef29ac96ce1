"""Vehicle clustering jobs: fit on traversal features, score later data."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.clustering import (
    assign_clusters,
    cluster_centres,
    fit_vehicle_clusters,
    vehicle_features,
)
from roadflow.operators.matching import match_sections
from roadflow.operators.ordering import many_parts
from roadflow.operators.passages import plate_passages, traversals
from roadflow.plans.common import matched_reads, reads_and_sections
from roadflow.session import checkpointed, work_dir
from roadflow.sources.tables import read_plate_reads

DEFAULT_SPLIT = "2021-03-05 00:00:00"


def features_of(reads: DataFrame, sections: DataFrame) -> DataFrame:
    matched = match_sections(reads.select("read_id", "plate", "gate", "ts"), sections)
    return vehicle_features(traversals(plate_passages(matched)))


def table_features(spark: SparkSession, tables_dir: str, only: Column | None = None) -> DataFrame:
    """Features of every plate, from all reads of the table or `only` some.

    k-means starts from the order of rows. Tables that fit a plain shuffle are
    left in theirs, so that their clusters stay as they are.
    """
    if many_parts(read_plate_reads(spark, tables_dir)):
        return vehicle_features(traversals(plate_passages(matched_reads(spark, tables_dir, only))))
    reads, sections = reads_and_sections(spark, tables_dir)
    return features_of(reads if only is None else reads.filter(only), sections)


def vehicle_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Cluster plates by mean traversal speed and count; the model and centres are saved."""
    features = checkpointed(table_features(spark, tables_dir))
    out = work_dir(spark, "vehicle_clusters")
    model = fit_vehicle_clusters(features, os.path.join(out, "model"), k=k)
    cluster_centres(spark, model).write.mode("overwrite").parquet(os.path.join(out, "centres"))
    # Scored with the fitted model in hand; the saved copy serves later data.
    return model.transform(features).select(
        "plate", "mean_speed_kmh", "traversals", F.col("cluster").cast("int").alias("cluster")
    )


def assign_vehicle_clusters(
    spark: SparkSession, tables_dir: str, split: str | datetime = DEFAULT_SPLIT, k: int = 4
) -> DataFrame:
    """Fit on reads before `split`, save the model, then score the later reads with the saved model."""
    cut = F.lit(str(split)).cast("timestamp")
    out = work_dir(spark, "assign_vehicle_clusters")
    model_path = os.path.join(out, "model")
    early = checkpointed(table_features(spark, tables_dir, F.col("ts") < cut))
    model = fit_vehicle_clusters(early, model_path, k=k)
    cluster_centres(spark, model).write.mode("overwrite").parquet(os.path.join(out, "centres"))
    late = table_features(spark, tables_dir, F.col("ts") >= cut)
    return assign_clusters(late, model_path)
