"""Cluster species by hourly activity profile, such as dawn or nocturnal activity."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.errors import VerificationFailure
from larkhouse.functions.sql import exprs, literal
from larkhouse.sources.scratch import materialize

_MAX_INITIALIZATIONS = 20


def cluster_hourly_profiles(
    facts: DataFrame,
    num_clusters: int = 4,
    min_detections: int = 30,
    max_iterations: int = 300,
) -> DataFrame:
    """Cluster species with at least ``min_detections`` by their share of detections in each local hour.

    Returns ``common_name``, ``detections``, ``cluster_no`` and the ``distance`` to the cluster centroid.
    Species are weighted equally regardless of frequency. Reaching ``max_iterations`` emits a ``RuntimeWarning``.
    """
    profiles = materialize(_build_hourly_profiles(facts, min_detections))
    distances = ", ".join(
        _euclidean_distance(centroid)
        for centroid in _fit_centroids(profiles, num_clusters, max_iterations)
    )
    return profiles.selectExpr(
        "*", f"CAST(array({distances}) AS array<double>) AS distances"
    ).selectExpr(
        "common_name",
        "detections",
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_no",
        "array_min(distances) AS distance",
    )


def _build_hourly_profiles(facts: DataFrame, min_detections: int) -> DataFrame:
    return (
        facts.filter("common_name IS NOT NULL")
        .groupBy(*exprs("common_name", "hour(detected_at) AS hour"))
        .count()
        .groupBy("common_name")
        .agg(
            *exprs(
                "sum(count) AS detections",
                "map_from_entries(collect_list((hour, count))) AS per_hour",
            )
        )
        .filter(f"detections >= {min_detections}")
        .selectExpr(
            "common_name",
            "detections",
            "transform(sequence(0, 23), h -> coalesce(per_hour[h], 0) / detections) shares",
        )
    )


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, max_iterations: int
) -> list[list[float]]:
    """Return the centroids of ``num_clusters`` non-empty clusters, or the distinct profiles if there are no more."""
    distinct_profiles = profiles.selectExpr("shares").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return sorted(row.shares for row in distinct_profiles)
    training = profiles.withColumn("features", array_to_vector(F.expr("shares")))
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            tol=0.0,
            maxIter=max_iterations,
        ).fit(training)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            if model.summary.numIter >= max_iterations:
                warnings.warn(
                    f"k-means did not converge in {max_iterations} passes",
                    RuntimeWarning,
                    stacklevel=3,
                )
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise VerificationFailure(
        f"k-means left a cluster empty from each of {_MAX_INITIALIZATIONS} starts"
    )


def _euclidean_distance(centroid: list[float]) -> str:
    squared_diffs = f"zip_with(shares, array({', '.join(map(literal, centroid))}), (share, mean) -> pow(share - mean, 2))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
