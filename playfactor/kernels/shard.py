"""A size-bounded catalog shard, held as an in-memory matrix by the task that scores queries against it."""

import numpy as np
import pyarrow as pa

from playfactor.kernels.arrow import to_matrix

_PAIRS_PER_BATCH = 1 << 11


class Shard:
    """Tracks sorted by cell and then by descending norm, so that a scan can terminate early.

    ``tracks`` must have ``id`` and ``features``, and may have ``cell`` and extra columns to include in results.
    """

    def __init__(self, tracks: pa.Table):
        vectors = to_matrix(tracks["features"])
        ids = tracks["id"].to_numpy()
        cells = (
            tracks["cell"].to_numpy()
            if "cell" in tracks.column_names
            else np.zeros(len(ids), np.int32)
        )
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, vectors.sum(axis=1), -norms, cells))
        self.ids = ids[order]
        self.cells = cells[order]
        self.norms = norms[order]
        self.vectors = vectors[order]
        self.details = tracks.drop_columns("features").take(order).combine_chunks()
        self.by_id = np.argsort(self.ids)
        self.max_norm = norms.max(initial=0.0)

        rows = np.arange(len(ids))
        is_duplicate = np.zeros(len(ids), bool)
        is_duplicate[1:] = (self.vectors[1:] == self.vectors[:-1]).all(axis=1) & (
            np.diff(self.cells) == 0
        )
        self.earlier_copies = rows - np.maximum.accumulate(
            np.where(is_duplicate, 0, rows)
        )

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Return the row index of each id, or -1 if it is not in this shard."""
        if not len(self.ids):
            return np.full(len(ids), -1)
        rows = self.by_id.take(
            np.searchsorted(self.ids, ids, sorter=self.by_id), mode="clip"
        )
        return np.where(self.ids[rows] == ids, rows, -1)

    def error(
        self, query_norms: np.ndarray, track_norms: np.ndarray | float
    ) -> np.ndarray:
        """Return an upper bound on the floating-point difference between matrix-product scores and ``exact_scores``."""
        return (
            2
            * (self.vectors.shape[1] + 2)
            * np.finfo(float).eps
            * query_norms
            * track_norms
        )

    def exact_scores(
        self, queries: np.ndarray, query_rows: np.ndarray, track_rows: np.ndarray
    ) -> np.ndarray:
        """Return the dot products of ``queries[query_rows]`` and the tracks at ``track_rows``, summed in a fixed order.

        The summation order of a matrix product depends on the CPU and the batch. Rescoring its top
        candidates ensures that identical vectors tie exactly, even across shards.
        """
        scores = np.empty(len(track_rows))
        for start in range(0, len(track_rows), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            products = queries.take(query_rows[batch], axis=0) * self.vectors.take(
                track_rows[batch], axis=0
            )
            scores[batch] = sum(products.T)
        return scores
