"""Merge each query's top-k results from multiple shards."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playfactor.kernels.arrow import from_ragged, to_ragged


def top_k_indices_per_group(
    offsets: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the top ``k`` indices of each group delimited by ``offsets``, by descending score, then ascending id."""
    neg_scores, offsets = -scores, offsets.tolist()
    return np.concatenate(
        [
            start + np.lexsort((ids[start:end], neg_scores[start:end]))[:k]
            for start, end in zip(offsets, offsets[1:])
        ]
    )


def merge_pairwise(
    lists: pa.ListArray, other_lists: pa.ListArray, k: int
) -> pa.ListArray:
    """Merge two list columns row by row, keeping the top ``k`` entries. Rows of ``other_lists`` may be null."""
    (lengths, entries), (other_lengths, other_entries) = to_ragged(lists), to_ragged(
        other_lists
    )
    if not len(other_entries):
        return lists
    rows = np.repeat(np.tile(np.arange(len(lists)), 2), np.r_[lengths, other_lengths])
    entries = pa.concat_arrays([entries, other_entries.cast(entries.type)]).take(
        np.argsort(rows, kind="stable")
    )
    return _build_top_k_lists(np.r_[0, np.cumsum(lengths + other_lengths)], entries, k)


def merge_sorted(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge batches into one row per query. The input must be sorted by its first column, the query key.

    A query may span batches. Only its running top ``k`` is buffered, regardless of how many lists it has.
    """
    pending = []
    for batch in batches:
        merged = _merge_adjacent_rows(pa.concat_batches([*pending, batch]), k)
        pending = [merged[-1:]]
        yield merged[:-1]
    yield from pending


def _merge_adjacent_rows(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    keys = batch.drop_columns("entries")
    is_new_query = pc.not_equal(keys[0][1:], keys[0][:-1]).to_numpy(
        zero_copy_only=False
    )
    starts = np.flatnonzero(np.r_[True, is_new_query])

    lengths, entries = to_ragged(batch["entries"])
    offsets = np.r_[0, np.cumsum(lengths)][np.r_[starts, len(batch)]]
    return pa.record_batch(
        [*keys.take(starts).columns, _build_top_k_lists(offsets, entries, k)],
        batch.schema,
    )


def _build_top_k_lists(
    offsets: np.ndarray, entries: pa.StructArray, k: int
) -> pa.ListArray:
    indices = top_k_indices_per_group(
        offsets, entries.field("id").to_numpy(), entries.field("score").to_numpy(), k
    )
    return from_ragged(np.minimum(np.diff(offsets), k), entries.take(indices))
