"""Cluster post coordinates into regions with k-means."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.places import filter_valid_locations
from corkboard.operators.sampling import SEED
from corkboard.sources.scratch import materialize_with_metrics

Centroid = tuple[float, float]

# Converged once every centroid is within this fraction of the overall standard deviation of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.002

# In degrees, about a tenth of a millimetre. Smaller distances are treated as rounding error.
_DISTANCE_EPSILON = 1e-9


def _fit_centroids(
    points: DataFrame, global_mean: Centroid, stddev: float, num_regions: int, seed: int
) -> list[Centroid]:
    """Fit k-means on the distinct coordinates, weighted by point count and standardised to be scale-invariant."""
    scaled = F.array(
        (F.col("latitude") - global_mean[0]) / stddev,
        (F.col("longitude") - global_mean[1]) / stddev,
    )
    weighted_points = (
        points.groupBy("latitude", "longitude")
        .count()
        .select(array_to_vector(scaled).alias("features"), "count")
    )
    model = KMeans(
        k=num_regions,
        weightCol="count",
        tol=CONVERGENCE_TOLERANCE / 2,
        maxIter=100,
        seed=seed,
    ).fit(weighted_points)
    return sorted(
        tuple((centroid * stddev + global_mean).tolist())
        for centroid in model.clusterCenters()
    )


def _with_nearest_centroid(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    squared_distances = [
        (F.col("latitude") - lat) ** 2 + (F.col("longitude") - lon) ** 2
        for lat, lon in centroids
    ]
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    with_distances = points.withColumn("distances", F.array(*squared_distances))
    return with_distances.select(
        *points.columns, nearest_index.cast("int").alias("cluster")
    )


def cluster_locations(
    geo: DataFrame, num_regions: int = 20, seed: int = SEED
) -> DataFrame:
    """Assign each distinct post location to the nearest of at most ``num_regions`` centroids.

    Distances are Euclidean, in degrees. If all points share one location, that is the only centroid.
    """
    points, metrics = materialize_with_metrics(
        filter_valid_locations(geo).distinct(),
        north=F.avg("latitude"),
        east=F.avg("longitude"),
        spread=F.sqrt(F.var_pop("latitude") + F.var_pop("longitude")),
    )
    global_mean = (metrics["north"] or 0.0, metrics["east"] or 0.0)
    stddev = metrics["spread"] or 0.0
    can_split = stddev > _DISTANCE_EPSILON and num_regions > 1
    centroids = (
        _fit_centroids(points, global_mean, stddev, num_regions, seed)
        if can_split
        else [global_mean]
    )
    while True:
        assigned = _with_nearest_centroid(points, centroids)
        cluster_means = list(centroids)
        for cluster, *mean in (
            assigned.groupBy("cluster").avg("latitude", "longitude").collect()
        ):
            cluster_means[cluster] = tuple(mean)
        if (
            max(map(math.dist, centroids, cluster_means))
            <= CONVERGENCE_TOLERANCE * stddev + _DISTANCE_EPSILON
        ):
            break
        centroids = cluster_means

    latitudes, longitudes = (
        F.get(F.lit(list(coordinates)), "cluster") for coordinates in zip(*centroids)
    )
    return assigned.withColumns(
        {"centre_latitude": latitudes, "centre_longitude": longitudes}
    )
