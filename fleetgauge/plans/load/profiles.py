"""Cluster devices by their daily load profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import utc_hour_of_day
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.workspace import run_concurrently, write_table

CLUSTER_COUNT = 4

_HOURS = range(24)
# k-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
_NUM_INITIALIZATIONS = 3


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each device's mean usage per UTC hour of day, filling gaps with its overall mean."""
    total, count = F.col("total"), F.col("count")
    overall_mean = F.sum(total) / F.sum(count)
    means = [
        F.coalesce(F.max(F.when(F.col("hour") == h, total / count)), overall_mean)
        for h in _HOURS
    ]
    return (
        readings.groupBy("device_id", utc_hour_of_day(F.col("event_ms")).alias("hour"))
        .agg(F.sum("cpu_usage").alias("total"), F.count("*").alias("count"))
        .groupBy("device_id")
        .agg(F.array(*means).alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = CLUSTER_COUNT
) -> DataFrame:
    """Add a ``cluster_id`` and the squared ``distance`` from that cluster's centroid."""
    features = write_table(profiles).withColumn("features", array_to_vector("profile"))
    if features.isEmpty():
        assigned = features.withColumn("cluster_id", F.lit(0))
    else:
        # Unlike the default solver, the row solver handles fewer distinct profiles than clusters.
        k_means = partial(
            KMeans, k=num_clusters, solver="row", predictionCol="cluster_id"
        )
        tasks = [
            partial(k_means(seed=seed).fit, features)
            for seed in range(_NUM_INITIALIZATIONS)
        ]
        models = run_concurrently(features.sparkSession, *tasks)
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            features
        )

    centroid = F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS]).alias(
        "centre"
    )
    centroids = assigned.groupBy("cluster_id").agg(centroid)
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assigned.join(F.broadcast(centroids), "cluster_id").select(
        "device_id", "profile", "cluster_id", distance.alias("distance")
    )


def cluster_load_profiles(
    spark: SparkSession, data_dir: str, num_clusters: int = CLUSTER_COUNT
) -> DataFrame:
    """Cluster the archive's devices into groups that can share capacity plans and alert levels."""
    return cluster_profiles(
        build_daily_profiles(Dataset(spark, data_dir).valid_readings()), num_clusters
    )
