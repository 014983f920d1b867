"""Views of Arrow batches that let a task work on megabytes of text at a time, without a Python object per value."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that a task processes at a time. Its working memory is tens of times larger.
SLICE_BYTES = 2 << 20


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the ``len + 1`` offsets of its values."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, buf, data = values.buffers()
    offsets = np.frombuffer(
        buf, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )[values.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data`` and the byte ``offsets`` that delimit its values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. length - 1`` for the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_size(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of values with a total size of at most ``limit``. A larger value gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into slices of about ``limit`` bytes. Individual texts are never split."""
    for texts in batches:
        for chunk in slice_by_size(as_bytes(texts)[1], limit):
            yield texts[chunk]


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for chunk in slice_by_size(as_bytes(batch["text"])[1], limit):
            yield batch[chunk]
