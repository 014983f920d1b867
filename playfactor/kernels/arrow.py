"""Conversions between Arrow list columns and numpy arrays that avoid creating a Python object per value."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_ragged(lists: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Return the length of each list (0 for null) and the flattened values."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.value_lengths().fill_null(0).to_numpy(), lists.flatten()


def to_pairs(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Explode a column of numeric lists into parallel arrays of row indices and values."""
    lengths, values = to_ragged(lists)
    return np.repeat(np.arange(len(lengths)), lengths), values.to_numpy()


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix with one row per vector."""
    lengths, values = to_ragged(vectors)
    width = lengths.max(initial=0)
    if (lengths != width).any():
        raise ValueError("vectors must be present and all of one length")
    return values.to_numpy().astype(np.float64).reshape(len(lengths), width)


def from_ragged(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    return from_ragged(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)
