"""Brute-force, single-process reference implementations for checking numeric results."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from playfactor.sources.folder import DataFolder

Vectors = dict[str, np.ndarray]

# Approximate score of a random ranking on the medium dataset.
RANDOM_SCORE = 0.012


def rows(data: DataFolder, name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(data.path(name)).to_pylist()


def plays(
    data: DataFolder, split: str = "train", min_count: int | None = 0
) -> list[tuple]:
    """Return ``(user, track, count)`` for rows with both ids, filtered by ``min_count`` unless it is None."""
    triples = [
        (row["user_id"], row["track_id"], row["count"])
        for row in rows(data, f"plays_{split}")
    ]
    with_ids = [triple for triple in triples if None not in triple[:2]]
    return [
        triple
        for triple in with_ids
        if min_count is None or (triple[2] is not None and triple[2] >= min_count)
    ]


def listen_counts(data: DataFolder) -> list[tuple]:
    """Return ``(user, track, distinct listen count)`` triples."""
    ids_by_pair = defaultdict(set)
    for row in rows(data, "listens"):
        ids_by_pair[row["user_id"], row["track_id"]].add(row["listen_id"])
    return [
        (*pair, len(listen_ids))
        for pair, listen_ids in ids_by_pair.items()
        if None not in pair
    ]


def swap_user_and_track(triples: list[tuple]) -> list[tuple]:
    """Reorder the triples as ``(track, user, count)``."""
    return [(track, user, count) for user, track, count in triples]


def read_vectors(data: DataFolder, kind: str) -> Vectors:
    """Read a factor table's vectors, keyed by raw id and ordered by numeric id."""
    table = sorted(rows(data, f"{kind}_factors"), key=lambda row: row["id"])
    return {row[f"{kind}_id"]: np.array(row["features"]) for row in table}


def split_user_track_vectors(factors_df: DataFrame) -> tuple[Vectors, Vectors]:
    """Split a ``(side, label, features)`` table into user vectors and track vectors."""
    factors = factors_df.collect()
    return tuple(
        {row.label: np.array(row.features) for row in factors if row.side == side}
        for side in ("user", "track")
    )


def solve(
    triples: list[tuple], fixed: Vectors, reg_param: float = 0.1, alpha: float = 1.0
) -> Vectors:
    """Solve the ALS normal equations per key from ``(key, fixed_id, count)`` rows, skipping ids not in ``fixed``."""
    matrix = np.array(list(fixed.values()))
    identity = np.eye(matrix.shape[1])
    lhs = defaultdict(lambda: matrix.T @ matrix)
    rhs = defaultdict(lambda: np.zeros(len(identity)))
    for key, fixed_id, count in triples:
        if fixed_id in fixed:
            vector, is_positive = fixed[fixed_id], count > 0
            rhs[key] += is_positive * (1 + alpha * count) * vector
            lhs[key] += is_positive * (
                alpha * count * np.outer(vector, vector) + reg_param * identity
            )
    return {
        key: np.linalg.solve(lhs[key], b) if b.any() else b for key, b in rhs.items()
    }


def loss(triples: list[tuple], users: Vectors, tracks: Vectors) -> float:
    """Compute the implicit ALS loss over all user-track pairs, with alpha 1 and regularization 0.1."""
    total = (
        (np.array(list(users.values())) @ np.array(list(tracks.values())).T) ** 2
    ).sum()
    for user, track, count in triples:
        if count > 0:
            x, y = users[user], tracks[track]
            total += (
                (1 + count) * (1 - x @ y) ** 2 - (x @ y) ** 2 + 0.1 * (x @ x + y @ y)
            )
    return total


def rankings(
    users: Vectors, tracks: Vectors, k: int = 500
) -> dict[str, list[tuple[str, float]]]:
    """Return each user's top ``k`` tracks with their scores; ties keep the order of ``tracks``."""
    track_ids = list(tracks)
    track_matrix = np.array(list(tracks.values())).T.copy()
    result = {}
    for user, vector in users.items():
        scores = sum(vector[:, None] * track_matrix)
        result[user] = [
            (track_ids[index], scores[index])
            for index in np.argsort(-scores, kind="stable")[:k]
        ]
    return result


def average_precision(ranking: list[tuple[str, float]], relevant: set[str]) -> float:
    """Sum the precision at each hit and divide by the number of relevant tracks."""
    hit_ranks = [
        rank for rank, (track, _) in enumerate(ranking, 1) if track in relevant
    ]
    return sum(hits / rank for hits, rank in enumerate(hit_ranks, 1)) / len(relevant)


def average_precisions(
    held_out: list[tuple], users: Vectors, tracks: Vectors
) -> np.ndarray:
    """Compute the average precision per held-out user, ignoring users and tracks unknown to the model."""
    relevant = defaultdict(set)
    for user, track, _ in held_out:
        if user in users and track in tracks:
            relevant[user].add(track)
    recommendations = rankings({user: users[user] for user in relevant}, tracks)
    return np.array(
        [average_precision(recommendations[user], relevant[user]) for user in relevant]
    )


def check_and_compute_recall(
    recommendations: DataFrame, data: DataFolder, split: str
) -> float:
    """Validate ``(user_id, pos, track_id, score)`` recommendations and return their recall against exact search."""
    users = read_vectors(data, "user")
    tracks = read_vectors(data, "track")
    expected_users = {
        row["user_id"] for row in rows(data, f"plays_{split}")
    } & users.keys()
    exact = rankings({user: users[user] for user in expected_users}, tracks)
    actual = recommendations.toPandas().sort_values("pos")
    hits = []
    assert set(actual.user_id) == expected_users
    for user, entries in actual.groupby("user_id"):
        assert list(entries.pos) == list(range(1, len(exact[user]) + 1))
        assert entries.track_id.is_unique and entries.score.is_monotonic_decreasing
        assert np.allclose(
            entries.score,
            np.array([tracks[track] for track in entries.track_id]) @ users[user],
        )
        hits.extend(entries.score >= exact[user][-1][1])
    return np.mean(hits)


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-9
) -> None:
    """Assert that the keys match and each vector is within ``tolerance``, relative to the expected vector's norm."""
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert (
            np.linalg.norm(actual[key] - vector)
            <= tolerance * np.linalg.norm(vector) + 1e-14
        ), key
