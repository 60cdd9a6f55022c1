"""Cluster interfaces by daily load profile to find low-traffic change windows."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from netweft.functions.numbers import finite_or_null
from netweft.operators.joins import union_by_name
from netweft.plans.staging.models import Staged
from netweft.sources.scratch import materialize

_HOURS_OF_DAY = range(24)


def build_load_profiles(polls: DataFrame) -> DataFrame:
    """Build each interface's `profile`: mean load per hour of day, normalized by its own average.

    Interfaces with a missing hour of the day or no load are excluded.
    """
    load = col("utilization_pct_out")
    hourly = (
        polls.where(load.isNotNull())
        .groupBy("interface_id", F.hour("metric_ts").alias("hour"))
        .agg(avg(load).alias("load"))
    )
    hourly_means = array(
        *(F.max(when(col("hour") == h, col("load"))) for h in _HOURS_OF_DAY)
    )
    mean_load = col("mean_utilization")
    return (
        hourly.groupBy("interface_id")
        .agg(
            count("*").alias("hours"),
            avg("load").alias("mean_utilization"),
            hourly_means.alias("day"),
        )
        .where((col("hours") == len(_HOURS_OF_DAY)) & (mean_load > 0))
        .select(
            "interface_id",
            mean_load,
            transform("day", lambda x: x / mean_load).alias("profile"),
        )
    )


def interface_load_clusters(
    spark: SparkSession, source_dir: str, *, clusters: int = 4, attempts: int = 2
) -> DataFrame:
    """Cluster the daily load profiles with k-means, keeping the best of `attempts` runs.

    `centre_distance` is the Euclidean distance from an interface's profile to its cluster centroid.
    Interfaces with a NaN or infinite reading are excluded from fitting and assigned to cluster 0
    with a distance of NaN.
    """
    all_profiles = materialize(
        build_load_profiles(Staged.open(spark, source_dir).polls)
    )
    is_finite = finite_or_null("mean_utilization").isNotNull()
    valid_profiles = all_profiles.where(is_finite)
    fallback_columns = {"cluster_id": lit(0), "centre_distance": lit(float("nan"))}
    if valid_profiles.select("profile").distinct().count() < 2:
        # Spark's k-means fails unless it can pick at least two distinct centroids.
        assigned = valid_profiles.withColumn("cluster_id", lit(0))
    else:
        points = valid_profiles.withColumn("features", array_to_vector(col("profile")))
        kmeans = KMeans(k=clusters, maxIter=100, predictionCol="cluster_id")
        models = (kmeans.fit(points, {kmeans.seed: seed}) for seed in range(attempts))
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    centroid = array(*(avg(col("profile")[hour]) for hour in _HOURS_OF_DAY))
    centroids = assigned.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most `clusters` centroids.
    with_centroids = assigned.join(broadcast(centroids), "cluster_id")
    with_distances = with_centroids.withColumn("centre_distance", distance)
    result = union_by_name(
        [with_distances, all_profiles.where(~is_finite).withColumns(fallback_columns)]
    )
    return result.select("interface_id", "mean_utilization", *fallback_columns)
