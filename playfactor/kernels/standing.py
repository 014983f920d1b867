"""Count the tracks in one shard that score above a target track, for a batch of user-track pairs."""

import numpy as np
import pyarrow as pa

from playfactor.kernels.arrow import to_matrix
from playfactor.kernels.shard import Shard

_BLOCK_SCORES = 1 << 23

# Scores are computed and compared in tiles that fit in the CPU cache.
_TILE_SCORES = 1 << 16

# With more thresholds than this, sorting the scores once is cheaper than one comparison pass per threshold.
_SMALL_THRESHOLD_COUNT = 48

# Relative and absolute tolerances for float32 rounding of the estimated scores.
_ROUNDING = 1 + 1e-6
_TINY = float(np.finfo(np.float32).tiny)


def tracks_ahead(requests: pa.RecordBatch, shard: Shard) -> pa.RecordBatch:
    """Replace ``features`` with ``ahead``: the number of tracks that outscore the target. Other tied tracks count 0.5.

    Each request has a user vector in ``features``, and the target's ``track_num_id`` and exact ``score``.
    Consecutive requests with the same vector share one scan of the shard.
    """
    vectors = to_matrix(requests["features"])
    # Scaling by a power of two is exact, and brings all scores within the float32 range.
    exponents = -np.frexp(np.linalg.norm(vectors, axis=1) * shard.max_norm)[1]
    vectors = np.ldexp(vectors, exponents[:, None])
    scores = np.ldexp(requests["score"].to_numpy(), exponents)
    in_shard = shard.find(requests["track_num_id"].to_numpy()) >= 0
    starts = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)])
    ends = np.r_[starts[1:], len(vectors)]

    distinct = _DistinctVectors(shard)
    counts = np.zeros(len(requests))
    queries_per_block = max(1, _BLOCK_SCORES // len(distinct.vectors))
    for offset in range(0, len(starts), queries_per_block):
        block = slice(offset, offset + queries_per_block)
        for start, end, estimates in zip(
            starts[block], ends[block], distinct.estimates(vectors[starts[block]])
        ):
            counts[start:end] = distinct.count_ahead(
                vectors[start], estimates, scores[start:end], in_shard[start:end]
            )
    return requests.drop_columns("features").append_column("ahead", pa.array(counts))


class _DistinctVectors:
    """The deduplicated vectors of a shard, each weighted by the number of tracks that share it."""

    def __init__(self, shard: Shard):
        self._shard = shard
        self._rows = np.flatnonzero(shard.earlier_copies == 0)
        self._tracks = np.diff(self._rows, append=len(shard.ids))
        self._copied = np.flatnonzero(self._tracks > 1)
        self.vectors = shard.vectors[self._rows]
        self._longest_from_end = np.maximum.accumulate(shard.norms[self._rows][::-1])
        self._room = np.empty((0, len(self._rows)), np.float32)

    def estimates(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's float32 scores in a buffer the next call reuses. Rounding never reverses their order."""
        if len(self._room) < len(queries):
            self._room = np.empty((len(queries), len(self._rows)), np.float32)
        scores = self._room[: len(queries)]
        tile_width = max(1, _TILE_SCORES // max(queries.shape))
        for start in range(0, len(self._rows), tile_width):
            scores[:, start : start + tile_width] = (
                queries @ self.vectors[start : start + tile_width].T
            )
        return scores

    def count_ahead(
        self,
        query: np.ndarray,
        estimates: np.ndarray,
        scores: np.ndarray,
        in_shard: np.ndarray,
    ) -> np.ndarray:
        """Count the tracks above each score from the estimates, using exact scores within the error margin."""
        if not query.any():
            return (len(self._shard.ids) - in_shard) / 2
        norm = np.linalg.norm(query)
        error = self._shard.error(norm, self._shard.max_norm)
        lower = (scores - error).astype(np.float32)
        upper = np.nextafter((scores + error).astype(np.float32), np.inf)
        max_counts, counts = self._count_from(
            estimates, np.concatenate([lower, upper]), norm
        ).reshape(2, -1)
        has_near_ties = max_counts - counts > in_shard
        for score in np.unique(scores[has_near_ties]):
            targets = np.flatnonzero(has_near_ties & (scores == score))
            close = np.flatnonzero(
                (estimates >= lower[targets[0]]) & (estimates < upper[targets[0]])
            )
            exact = self._shard.exact_scores(
                query[None], np.zeros(len(close), int), self._rows[close]
            )
            counts[targets] += (
                self._tracks[close] @ ((exact > score) + (exact == score) / 2)
                - in_shard[targets] / 2
            )
        return counts

    def _count_from(
        self, estimates: np.ndarray, thresholds: np.ndarray, norm: float
    ) -> np.ndarray:
        """Count the tracks whose estimate is at or above each threshold, for a query with the given ``norm``.

        Vectors whose norm is too small to reach a threshold's magnitude all fall on one side of it, and are pruned.
        """
        pruned = np.searchsorted(
            self._longest_from_end,
            (np.abs(thresholds, dtype=float) - _TINY) / (norm * _ROUNDING),
        )
        ends = len(estimates) - pruned
        if len(thresholds) > _SMALL_THRESHOLD_COUNT:
            sorted_scores = np.sort(estimates[: ends.max()])
            counts = (
                len(sorted_scores)
                - np.searchsorted(sorted_scores, thresholds)
                + pruned.min() * (thresholds < 0)
            )
        else:
            counts = pruned * (thresholds < 0)
            for start in range(0, ends.max(), 2 * _TILE_SCORES):
                tile, sizes = (
                    estimates[start : start + 2 * _TILE_SCORES],
                    np.maximum(ends - start, 0).tolist(),
                )
                counts += [
                    np.count_nonzero(tile[:size] >= threshold)
                    for threshold, size in zip(thresholds, sizes)
                ]
        duplicated = self._copied[np.argsort(-estimates[self._copied])]
        cumulative_duplicates = np.concatenate(
            [[0.0], np.cumsum(self._tracks[duplicated] - 1)]
        )
        return (
            counts
            + cumulative_duplicates[
                np.searchsorted(-estimates[duplicated], -thresholds, "right")
            ]
        )
