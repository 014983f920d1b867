"""K-means clustering of tracks by vector direction."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, desc, lit, xxhash64, zip_with

from playfactor.operators.geometry import normalize_features
from playfactor.operators.index import assign_cells, cell_means
from playfactor.runtime.scratch import Scratch

# The k-means input is partitioned based on the data alone, so that clusters are reproducible across sessions.
_POINTS_PER_TASK = 25_000
_MAX_TASKS = 4_096

# Unit vectors with a squared distance below this are considered equal, up to floating-point error.
_DIRECTION_TOLERANCE = 1e-24


def cluster_tracks(
    tracks: DataFrame, scratch: Scratch, clusters: int = 16, seed: int = 1
) -> DataFrame:
    """Run k-means on the L2-normalized vectors and return ``(track_id, cluster_id, squared_distance)``.

    No cluster is empty; there are fewer than ``clusters`` only if there are fewer distinct directions.
    The distance is measured to the mean of the track's cluster. Zero vectors are dropped.
    """
    normalized = scratch.table(
        normalize_features(tracks.select("track_id", "features"))
    )
    centroids, means = _reseed_empty_clusters(
        normalized, _fit_centres(normalized, clusters, seed), clusters
    )
    cluster_mean = lit(means.tolist()).cast("array<array<double>>")[col("cell")]
    squared_diffs = zip_with("features", cluster_mean, lambda x, mu: (x - mu) ** 2)
    return assign_cells(normalized, centroids).select(
        "track_id",
        col("cell").alias("cluster_id"),
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
            "squared_distance"
        ),
    )


def _fit_centres(normalized: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Fit centroids on the distinct unit vectors, weighted by frequency and partitioned deterministically."""
    count = normalized.count()
    if not count:
        return np.empty((0, 0))
    points = (
        normalized.groupBy("features")
        .count()
        .repartition(
            min(math.ceil(count / _POINTS_PER_TASK), _MAX_TASKS), xxhash64("features")
        )
        .sortWithinPartitions("features")
        .withColumn("features", array_to_vector("features"))
    )
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=1e-3, weightCol="count", solver="row"
    )
    return np.array(kmeans.fit(points).clusterCenters())


def _reseed_empty_clusters(
    normalized: DataFrame, centroids: np.ndarray, clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return centroids that each have at least one assigned track, and the mean vector of each cluster.

    Each cluster that k-means left empty is reseeded with the track farthest from its nearest centroid.
    """
    means = centroids
    for attempts_left in reversed(range(2 * clusters if len(centroids) else 0)):
        non_empty, means = cell_means(normalized, centroids)
        centroids = centroids[non_empty]
        if len(centroids) == clusters or not attempts_left:
            break
        farthest = (
            assign_cells(normalized, centroids)
            .orderBy(desc("offset"), "features")
            .first()
        )
        if farthest.offset < _DIRECTION_TOLERANCE:
            break
        centroids = np.vstack([centroids, farthest.features])
    return centroids, means
