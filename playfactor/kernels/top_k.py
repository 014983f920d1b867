"""Top-k track search over one shard for a batch of queries."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playfactor.kernels.arrow import from_ragged, to_matrix, to_pairs, to_ragged
from playfactor.kernels.merge import top_k_indices_per_group, merge_pairwise
from playfactor.kernels.shard import Shard

# Request columns that control the search. All others are passed through.
SEARCH_CONTROL_COLUMNS = ("features", "floor", "cells", "banned", "rivals")

# Scores are computed in blocks that fit in the CPU cache.
_BLOCK_TRACKS = 4096
_BLOCK_SCORES = 1 << 18

# Maximum number of probes (query-cell pairs) that a task materialises at a time.
PROBES_PER_BATCH = 2_000_000

# Below every real score, but above the -inf that marks a banned track.
_MIN_SCORE = -1e300


def batch_by_probe_count(requests: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split requests into batches of about ``PROBES_PER_BATCH`` probes, as probes per query grow with index size."""
    if "cells" not in requests.column_names:
        return iter([requests])
    starts = np.unique(
        to_ragged(requests["cells"])[0].cumsum() // PROBES_PER_BATCH, return_index=True
    )[1]
    return (
        requests[start:end]
        for start, end in pairwise([*starts.tolist(), len(requests)])
    )


def top_tracks(
    requests: pa.RecordBatch, shard: Shard, k: int, fields: Sequence[str]
) -> pa.RecordBatch:
    """Return each request's top ``k`` tracks in ``entries``, ordered by descending score, then ascending id.

    A request has the query vector in ``features``. Optional columns are ``floor``, the minimum useful
    score; ``cells``, the only cells to probe, best first; ``banned``, track ids to exclude; and
    ``rivals``, its entries from other shards. Each entry holds the shard columns listed in ``fields``
    and the score.
    """
    query_ids, rows, scores = _search_shard(requests, shard, k).winners()
    columns = [shard.details[field].take(rows).combine_chunks() for field in fields]
    entries = pa.StructArray.from_arrays(
        [*columns, pa.array(scores)], [*fields, "score"]
    )
    entry_lists = from_ragged(np.bincount(query_ids, minlength=len(requests)), entries)
    if "rivals" in requests.column_names:
        entry_lists = merge_pairwise(entry_lists, requests["rivals"], k)
    keys = requests.drop_columns(
        [name for name in SEARCH_CONTROL_COLUMNS if name in requests.column_names]
    )
    return keys.append_column("entries", entry_lists)


def get_unresolved_thresholds(
    requests: pa.RecordBatch,
    shard: Shard,
    k: int,
    other_max_norm: float,
    id_cutoff: float,
) -> pa.RecordBatch:
    """Return the first key and this shard's score threshold (``floor``) for requests that still need other shards.

    In the other shards, all vector norms are at most ``other_max_norm`` and all ids are above ``id_cutoff``.
    """
    shortlist = _search_shard(requests, shard, k, other_max_norm)
    thresholds, is_unresolved = shortlist.outlook(
        np.count_nonzero(shard.ids <= id_cutoff)
    )
    key_column = next(
        name for name in requests.column_names if name not in SEARCH_CONTROL_COLUMNS
    )
    return pa.record_batch(
        {key_column: requests[key_column], "floor": thresholds}
    ).filter(is_unresolved)


def _search_shard(
    requests: pa.RecordBatch, shard: Shard, k: int, other_max_norm: float = np.inf
) -> "_Shortlist":
    shortlist = _Shortlist(requests, shard, k, other_max_norm)
    if "cells" in requests.column_names and "banned" not in requests.column_names:
        shortlist.start_from(*to_pairs(requests["cells"]))
    for rows, query_ids in _iter_cell_probes(requests, shard):
        shortlist.visit(query_ids, rows)
    return shortlist


def _iter_cell_probes(
    requests: pa.RecordBatch, shard: Shard
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's rows and the queries that probe it, in descending order of the cell's largest norm."""
    cells, starts = np.unique(shard.cells, return_index=True)
    rows_by_cell = np.split(np.arange(len(shard.cells)), starts[1:])
    if "cells" in requests.column_names:
        query_ids, probed_cells = to_pairs(requests["cells"])
        order = np.argsort(probed_cells, kind="stable")
        query_ids, probed_cells = query_ids[order], probed_cells[order]
        bounds = zip(
            np.searchsorted(probed_cells, cells, "left"),
            np.searchsorted(probed_cells, cells, "right"),
        )
        queries_by_cell = [query_ids[start:end] for start, end in bounds]
    else:
        queries_by_cell = [np.arange(len(requests))] * len(cells)
    for cell in np.argsort(-shard.norms[starts]):
        yield rows_by_cell[cell], queries_by_cell[cell]


class _Shortlist:
    """Each query's top-k candidates, and a threshold that is a lower bound on its k-th best score.

    A query stops early, with partial results, once no vector of norm ``other_max_norm`` can reach its threshold.
    """

    def __init__(
        self, requests: pa.RecordBatch, shard: Shard, k: int, other_max_norm: float
    ):
        self._shard, self._k = shard, k
        self._queries = to_matrix(requests["features"])
        self._norms = np.linalg.norm(self._queries, axis=1)
        self._enough = np.where(self._norms > 0, self._norms, 1.0) * other_max_norm
        self._floors = np.full(len(requests), _MIN_SCORE)
        if "floor" in requests.column_names:
            self._floors = np.fmax(
                self._floors, requests["floor"].to_numpy(zero_copy_only=False)
            )

        self._banned_for = self._banned_rows = np.empty(0, int)
        if "banned" in requests.column_names:
            query_ids, track_ids = to_pairs(requests["banned"])
            rows = shard.find(track_ids)
            order = np.argsort(rows)
            self._banned_for = query_ids[order]
            self._banned_rows = rows[order]

        # Ties are broken by ascending id, so only this many of the first tied tracks can make a query's top k.
        self._reach = k + np.bincount(self._banned_for, minlength=len(requests))

        # Chunks of three parallel arrays: the query index, shard row and estimated score of each candidate.
        self._found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._size = 0
        for query_id in np.flatnonzero(self._norms == 0):
            self._answer_zero_query(query_id)

    def start_from(self, query_ids: np.ndarray, cells: np.ndarray) -> None:
        """Initialise each query's threshold from its first ``2 * k`` tracks, to keep the candidate set small."""
        starts, ends = (
            np.searchsorted(self._shard.cells, cells, side)
            for side in ("left", "right")
        )
        offsets = np.cumsum(ends - starts) - (ends - starts)
        offsets -= offsets[np.searchsorted(query_ids, query_ids)]
        seed_size = 2 * self._k
        seed_probes = np.flatnonzero((offsets < seed_size) & (ends > starts))
        seed_probes = seed_probes[np.argsort(cells[seed_probes], kind="stable")]

        scores = np.full((len(self._queries), 2 * seed_size), _MIN_SCORE)
        for probes in np.split(
            seed_probes, np.flatnonzero(np.diff(cells[seed_probes], prepend=-1))
        )[1:]:
            vectors = self._shard.vectors[starts[probes[0]] : ends[probes[0]]][
                :seed_size
            ]
            flat_indices = (2 * seed_size * query_ids[probes] + offsets[probes])[
                :, None
            ] + np.arange(len(vectors))
            scores.put(flat_indices, self._queries[query_ids[probes]] @ vectors.T)
        kth_scores = np.partition(scores[:, :seed_size], self._k, axis=1)[:, self._k]
        self._floors = np.maximum(
            self._floors,
            kth_scores - self._shard.error(self._norms, self._shard.max_norm),
        )

    def visit(self, query_ids: np.ndarray, rows: np.ndarray) -> None:
        """Probe one cell. Later duplicates of a vector are scored only for queries whose top k could include them."""
        query_ids = query_ids[self._norms[query_ids] > 0]
        limit = self._k
        while len(query_ids) and len(rows):
            within_limit = self._shard.earlier_copies[rows] < limit
            self._scan(query_ids, rows[within_limit])
            query_ids = query_ids[self._reach[query_ids] > limit]
            rows = rows[~within_limit]
            limit = limit * 5 // 4 + 1

    def winners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, shard row and exact score of every top-k track, ordered by query and rank."""
        self._tighten()
        query_ids, rows, _ = self._found[0]
        scores = self._shard.exact_scores(self._queries, query_ids, rows)
        top_indices = top_k_indices_per_group(
            self._bounds(query_ids), self._shard.ids[rows], scores, self._k
        )
        return query_ids[top_indices], rows[top_indices], scores[top_indices]

    def outlook(self, num_lowest_ids: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's threshold and whether it needs other shards, given how many lowest ids this one has."""
        self._tighten()
        return self._floors, np.where(
            self._norms > 0,
            ~(self._floors > self._enough),
            self._reach > num_lowest_ids,
        )

    def _answer_zero_query(self, query_id: int) -> None:
        """Select the smallest ids without a scan, since a zero vector scores 0 against every track."""
        banned_rows = self._banned_rows[self._banned_for == query_id]
        rows = np.setdiff1d(
            self._shard.by_id[: self._reach[query_id]], banned_rows, assume_unique=True
        )
        self._found.append((np.full(len(rows), query_id), rows, np.zeros(len(rows))))

    def _scan(self, query_ids: np.ndarray, rows: np.ndarray) -> None:
        """Score rows sorted by descending norm. A query stops once the norms are too small to reach its threshold."""
        for start in range(0, len(rows), _BLOCK_TRACKS):
            block = rows[start : start + _BLOCK_TRACKS]
            max_norm = self._shard.norms[block[0]]
            norms = self._norms[query_ids]
            query_ids = query_ids[
                norms * max_norm + self._shard.error(norms, max_norm)
                >= self._floors[query_ids]
            ]
            query_ids = query_ids[self._floors[query_ids] <= self._enough[query_ids]]
            if not len(query_ids):
                return
            vectors = self._shard.vectors[block]
            queries_per_block = _BLOCK_SCORES // len(block)
            for offset in range(0, len(query_ids), queries_per_block):
                self._offer(
                    query_ids[offset : offset + queries_per_block], block, vectors
                )
            if self._size > 3 * self._k * len(self._queries):
                self._tighten()

    def _offer(
        self, query_ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Add the candidates in one block that meet the thresholds, first raising the thresholds if too many do."""
        scores = self._queries[query_ids] @ vectors.T
        self._ban(scores, query_ids, rows)
        error = self._shard.error(self._norms[query_ids], self._shard.norms[rows[0]])
        is_candidate = scores >= (self._floors[query_ids] - error)[:, None]
        if np.count_nonzero(is_candidate) > 2 * self._k * len(query_ids):
            kth_scores = np.partition(scores, -self._k, axis=1)[:, -self._k]
            self._floors[query_ids] = np.maximum(
                self._floors[query_ids], kth_scores - error
            )
            is_candidate = scores >= (self._floors[query_ids] - error)[:, None]
        flat_indices = np.flatnonzero(is_candidate)
        query_positions, row_positions = np.divmod(flat_indices, len(rows))
        self._found.append(
            (query_ids[query_positions], rows[row_positions], scores.take(flat_indices))
        )
        self._size += len(flat_indices)

    def _ban(self, scores: np.ndarray, query_ids: np.ndarray, rows: np.ndarray) -> None:
        start, end = np.searchsorted(self._banned_rows, [rows[0], rows[-1] + 1])
        if start < end:
            ban_query_ids = self._banned_for[start:end]
            banned_rows = self._banned_rows[start:end]
            mask = np.isin(ban_query_ids, query_ids) & np.isin(banned_rows, rows)
            scores[
                np.searchsorted(query_ids, ban_query_ids[mask]),
                np.searchsorted(rows, banned_rows[mask]),
            ] = -np.inf

    def _tighten(self) -> None:
        """Raise each threshold to the k-th best guaranteed score so far, and prune the candidates below it."""
        query_ids, rows, scores = map(np.concatenate, zip(*self._found))
        order = np.argsort(
            query_ids.astype(np.min_scalar_type(len(self._queries))), kind="stable"
        )
        query_ids = query_ids[order]
        rows = rows[order]
        scores = scores[order]
        error = self._shard.error(self._norms[query_ids], self._shard.norms[rows])
        lower_bounds = scores - error
        for query_id, (start, end) in enumerate(
            pairwise(self._bounds(query_ids).tolist())
        ):
            if end - start > self._k:
                kth_score = np.partition(lower_bounds[start:end], -self._k)[-self._k]
                self._floors[query_id] = max(self._floors[query_id], kth_score)
        is_candidate = scores + error >= self._floors[query_ids]
        self._found = [
            (query_ids[is_candidate], rows[is_candidate], scores[is_candidate])
        ]
        self._size = np.count_nonzero(is_candidate)

    def _bounds(self, query_ids: np.ndarray) -> np.ndarray:
        """Return the start offset of each query's candidates, plus the end offset. ``query_ids`` must be sorted."""
        return np.searchsorted(query_ids, np.arange(len(self._queries) + 1))
