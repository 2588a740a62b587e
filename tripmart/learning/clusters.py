"""Clustering of pickup zones by hourly demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numbers import array_sum, or_zero
from tripmart.runtime import run_concurrently, materialize

_SEEDS = (1, 2, 3, 4)


def cluster_daily_profiles(
    facts: DataFrame, num_clusters: int = 4, min_trips: int = 24
) -> DataFrame:
    """Cluster pickup zones with k-means on their share of trips per hour of day.

    Each zone gets a ``cluster_id`` (the lowest zone ID in its cluster) and its ``squared_distance``
    from the centroid. K-means can converge to a local optimum, so the best of several seeds is used.
    """
    profiles = materialize(
        _build_daily_profiles(facts).filter(F.col("trips") >= min_trips)
    )
    features = profiles.withColumn("features", array_to_vector("profile"))
    assigned = (
        features.withColumn("prediction", F.lit(0))
        if profiles.isEmpty()
        else _assign_clusters(features, num_clusters)
    )

    centroids = assigned.groupBy("prediction").agg(
        F.min("pickup_locationid").alias("cluster_id"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return assigned.join(centroids, "prediction").select(
        "pickup_locationid",
        "trips",
        "cluster_id",
        array_sum(squared_diffs).alias("squared_distance"),
    )


def _build_daily_profiles(facts: DataFrame) -> DataFrame:
    """Return each pickup zone's total ``trips`` and its ``profile``, an array of 24 hourly trip shares."""
    hours = F.sequence(F.lit(0), F.lit(23))
    profile = F.transform(
        hours,
        lambda hour: or_zero(F.try_element_at("trips_by_hour", hour)) / F.col("trips"),
    )
    return (
        facts.groupBy("pickup_locationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pickup_locationid")
        .agg(
            F.sum("count").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "trips_by_hour"
            ),
        )
        .select("pickup_locationid", "trips", profile.alias("profile"))
    )


def _assign_clusters(features: DataFrame, num_clusters: int) -> DataFrame:
    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        return KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=1000,
            tol=1e-9,
            solver="row",
        ).fit(features)

    best_model = min(
        run_concurrently(features.sparkSession, fit, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features)
