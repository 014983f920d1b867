"""64-bit word hashing. A word is a maximal run of bytes other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playfactor.llm.batches import as_bytes, lengths_to_offsets, positions_within_runs

# SplitMix64 constants: the increment and the two finalizer multipliers.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The hash, first byte and last byte of each word in a batch, flattened. ``bounds`` holds per-text offsets."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    last_bytes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split a batch of texts into words and hash them, vectorized over 8-byte chunks."""
    data, text_offsets = as_bytes(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)

    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * positions_within_runs(
        chunk_counts
    )
    bytes_left = (np.repeat(ends, chunk_counts) - chunk_starts).astype(np.uint64)
    chunks = uint64_windows[chunk_starts] << (64 - 8 * np.minimum(bytes_left, 8))
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + bytes_left * HASH_INCREMENT),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return Words(
        hashes, data[starts], data[ends - 1], np.searchsorted(starts, text_offsets)
    )
