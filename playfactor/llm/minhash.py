"""Shingling, MinHash signatures, and pairwise comparison of a bounded tile of documents within one task."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playfactor.kernels.arrow import from_matrix, from_ragged, to_pairs, to_ragged
from playfactor.llm.batches import as_bytes, lengths_to_offsets
from playfactor.llm.words import HASH_INCREMENT, mix64, split_words

SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_key binary, signature array<bigint>, "
    "low_bytes binary, shingles array<bigint>"
)

_SHINGLES_PER_BATCH = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: Jaccard similarity of at least ``percent`` between sets of ``words``-word shingles.

    ``coordinates`` is the signature length. The false negative rate is at most ``miss_probability`` for pairs
    exactly at the threshold, and far lower for more similar pairs. Pairs below the threshold are never matched.
    """

    percent: int = 80
    words: int = 5
    coordinates: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.words < 1
            or not 0 < self.coordinates <= _SHINGLES_PER_BATCH // 2
        ):
            raise ValueError(f"{self} is out of range")
        if self.collisions < 1:
            raise ValueError(
                f"{self} needs more coordinates to reach its miss probability"
            )

    @property
    def collisions(self) -> int:
        """The minimum number of matching signature coordinates, derived from the binomial tail."""
        n, p = self.coordinates, self.percent / 100
        cdf = itertools.accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(mass <= self.miss_probability for mass in cdf)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * HASH_INCREMENT
            + padded[offset : offset + len(window_hashes)]
        )
    hashes = mix64(window_hashes)

    sets = []
    for start, count in zip(
        words.bounds + (width - 1) * np.arange(len(words.bounds)), np.diff(words.bounds)
    ):
        shingles = np.sort(
            hashes[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return sets


def compute_sketches(
    texts: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Compute MinHash sketches (``SKETCH_SCHEMA``) for a batch of ``(doc_id, text)`` rows.

    ``set_key`` is a fingerprint of the shingle set. Each signature entry hashes a coordinate together with its
    minimum shingle, so equal entries mean equal coordinate-value pairs. ``low_bytes`` holds each entry's low byte.
    """
    seeds = mix64(
        np.arange(1, similarity.coordinates + 1, dtype=np.uint64) * HASH_INCREMENT
    )
    multipliers = (seeds.astype(np.uint32) | 1)[:, None]
    offsets = (seeds >> 32).astype(np.uint32)[:, None]

    def find_min_shingles(shingles: np.ndarray) -> np.ndarray:
        if len(shingles) > _SHINGLES_PER_BATCH:
            batches = np.split(
                shingles, range(_SHINGLES_PER_BATCH, len(shingles), _SHINGLES_PER_BATCH)
            )
            return find_min_shingles(
                np.concatenate([find_min_shingles(batch) for batch in batches])
            )
        permuted = multipliers * shingles.astype(np.uint32)
        permuted += offsets
        return shingles[permuted.argmin(axis=1)]

    sets = shingle_sets(texts["text"], similarity.words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    signatures = mix64(
        np.array(
            [
                find_min_shingles(shingles) if len(shingles) else seeds
                for shingles in sets
            ]
        )
        + seeds
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_shingles": sizes,
            "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": from_matrix(signatures.view(np.int64)),
            "low_bytes": [row.tobytes() for row in signatures.astype(np.uint8)],
            "shingles": from_ragged(sizes, np.concatenate(sets).view(np.int64)),
        }
    )


def find_candidate_pairs(
    tile: pa.Table, threshold_pct: int, min_collisions: int
) -> np.ndarray:
    """Return an upper-triangular boolean mask of the tile's candidate pairs.

    Candidates have different ``component_id`` values, pass the size filter, share no ``earlier`` posting list
    (which would already cover the pair), and match in at least ``min_collisions`` coordinates. Comparing only
    one byte per coordinate can overcount collisions but never undercounts them.
    """
    components = tile["component_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    size_mask = 100 * sizes[:, None] >= threshold_pct * sizes
    pair_mask = np.triu((components[:, None] != components) & size_mask & size_mask.T)

    rows, list_ids = to_pairs(tile["earlier"])
    if len(list_ids):
        _, columns, list_sizes = np.unique(
            list_ids, return_inverse=True, return_counts=True
        )
        membership = np.zeros((len(tile), len(list_sizes)), bool)
        membership[rows, columns] = True
        shared = membership[:, list_sizes > 1].astype(np.float32)
        pair_mask &= shared @ shared.T == 0

    low_bytes = as_bytes(tile["low_bytes"].combine_chunks())[0].reshape(len(tile), -1)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        candidates = np.flatnonzero(pair_mask[row])
        pair_mask[row, candidates] = (
            np.count_nonzero(low_bytes[candidates] == low_bytes[row], axis=1)
            >= min_collisions
        )
    return pair_mask


def verify_candidate_pairs(
    tile: pa.Table, pair_mask: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield the ``doc_id`` pairs of candidates whose exact Jaccard similarity meets the threshold.

    Pairs that are already connected are skipped, so the result is a spanning forest.
    """
    doc_ids = tile["doc_id"].to_pylist()
    components = tile["component_id"].to_numpy().copy()
    sizes, values = to_ragged(tile["shingles"])
    sizes = sizes.astype(np.int64)
    sets = np.split(values.to_numpy().view(np.uint64), np.cumsum(sizes)[:-1])
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        candidates = np.flatnonzero(pair_mask[row] & (components != components[row]))
        if not len(candidates):
            continue
        candidate_shingles = np.concatenate(
            [sets[candidate] for candidate in candidates]
        )
        is_shared = (
            sets[row].take(np.searchsorted(sets[row], candidate_shingles), mode="clip")
            == candidate_shingles
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for candidate in candidates[
            100 * overlap >= threshold_pct * (sizes[row] + sizes[candidates] - overlap)
        ]:
            if components[candidate] != components[row]:
                components[components == components[candidate]] = components[row]
                yield doc_ids[row], doc_ids[candidate]
