"""Track clustering, 2D projection, and vectors derived from audio features."""

import numpy as np
import pytest

from playfactor.operators.clustering import cluster_tracks
from playfactor.runtime.session import create_local_dataframe


def converged_cost(points, num_clusters, seed):
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[
        :num_clusters
    ]
    for _ in range(60):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return squared_distances.min(axis=1).sum()


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([[1, 0], [2, 0], [0, 3], [0, 0]], 2),
        ([[1, 1]] * 40, 1),
        ([[1, 0]] * 500 + [[1, step * 1e-7] for step in range(1, 4)] + [[0, 1]], 4),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_directions(
    spark, scratch, vectors, expected
):
    rows = [(str(track_id), vector) for track_id, vector in enumerate(vectors)]
    clustered = cluster_tracks(
        create_local_dataframe(spark, rows, "track_id string, features array<float>"),
        scratch,
        clusters=4,
    )
    assert {row.cluster_id for row in clustered.collect()} == set(range(expected))
