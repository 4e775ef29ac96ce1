"""Vehicle clusters: k-means on per-plate traversal features (Spark ML).

Features per plate are its mean traversal speed and its traversal count,
scaled to unit variance. The fitted pipeline (scaler and k-means) is saved
so that later data can be scored against the same centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.passages import with_travel

FEATURES = ["mean_speed_kmh", "traversals"]
# Centres that move less than this, in scaled units, only do so by rounding.
SETTLED = 1e-9


def vehicle_features(traversal_rows: DataFrame) -> DataFrame:
    """Per plate with at least one non-null speed: mean speed and traversal count."""
    rows = with_travel(traversal_rows)
    return (
        rows.groupBy("plate")
        .agg(F.avg("speed_kmh").alias("mean_speed_kmh"), F.count(F.lit(1)).alias("traversals"))
        .filter(F.col("mean_speed_kmh").isNotNull())
    )


def cluster_pipeline(k: int = 4, seed: int = 7) -> Pipeline:
    """Assemble, scale to unit variance, then k-means run until the centres stand still."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=False, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_scaled", predictionCol="cluster", maxIter=1000, tol=SETTLED),
        ]
    )


def fit_vehicle_clusters(features: DataFrame, model_path: str, k: int = 4, seed: int = 7) -> PipelineModel:
    """Fit the pipeline on `features` and save it to `model_path` (overwriting)."""
    model = cluster_pipeline(k, seed).fit(features)
    kmeans = model.stages[2]
    if kmeans.summary.numIter >= kmeans.getMaxIter():
        raise RuntimeError(f"k-means did not settle in {kmeans.getMaxIter()} iterations")
    model.write().overwrite().save(model_path)
    return model


def cluster_centres(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The k centres of a fitted model (a k-row table), scaled and in original units."""
    std = model.stages[1].std.toArray()
    rows = [
        (i, float(c[0]), float(c[1]), float(c[0] * std[0]), float(c[1] * std[1]))
        for i, c in enumerate(model.stages[2].clusterCenters())
    ]
    return spark.createDataFrame(
        rows, "cluster int, scaled_speed double, scaled_traversals double, mean_speed_kmh double, traversals double"
    )


def assign_clusters(features: DataFrame, model_path: str) -> DataFrame:
    """Score plates with the saved model: the nearest centre on scaled features."""
    model = PipelineModel.load(model_path)
    return model.transform(features).select(
        "plate", "mean_speed_kmh", "traversals", F.col("cluster").cast("int").alias("cluster")
    )
