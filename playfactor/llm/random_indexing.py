"""Word vectors built by random indexing (Sahlgren, 2005) and pooled into one vector per document.

Each word has a sparse random index vector derived from its hash. A word's context vector is the sum of the
index vectors of its neighbours across the corpus. Words are hashed into the rows of a fixed-size table, so
the model does not grow with the vocabulary.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playfactor.kernels.arrow import from_matrix
from playfactor.llm.batches import iter_row_slices
from playfactor.llm.frames import text_or_empty
from playfactor.llm.words import HASH_INCREMENT, Words, mix64, split_words
from playfactor.runtime.parallel import task_count

_ROW_BITS = 15
_DIMENSION_BITS = 6
_NONZEROS = 4
_SPELLING_DIMENSIONS = 32

ROWS = 1 << _ROW_BITS
DIMENSIONS = 1 << _DIMENSION_BITS
POOLED_DIMENSIONS = DIMENSIONS + _SPELLING_DIMENSIONS + 3

# Number of stripes the table is split into for aggregation across tasks.
_STRIPES = 256

# Pseudo-count added to the word count when pooling, which smooths the vectors of very short texts.
_PRIOR_WORDS = 4


def fit_context_vectors(docs: DataFrame) -> np.ndarray:
    """Fit the ``ROWS`` by ``DIMENSIONS`` table of L2-normalized context vectors on all words in the corpus.

    The sums are integers, so they do not depend on document order or partitioning.
    """
    schema = "stripe int, sums array<bigint>"
    stripes = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(_sum_contexts, schema)
        .repartition(min(_STRIPES, task_count(docs.sparkSession)), "stripe")
        .mapInArrow(_sum_stripes, schema)
        .toArrow()
    )
    table = np.zeros((_STRIPES, ROWS * DIMENSIONS // _STRIPES), np.float32)
    for stripe, sums in zip(stripes["stripe"].to_pylist(), stripes["sums"]):
        table[stripe] = sums.values.to_numpy()
    table = table.reshape(ROWS, DIMENSIONS)
    return table / np.maximum(1, np.linalg.norm(table, axis=1, keepdims=True))


def pool_word_vectors(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Mean-pool word vectors into one row of ``POOLED_DIMENSIONS`` per text. Texts with no words get all zeros.

    A word's vector is its context vector followed by the index vectors of its first and last byte, which
    are a fallback for words too rare to have a context. Each row holds the mean of these vectors and three
    features the mean does not capture: the duplicate-word rate, the consecutive-repeat rate and the log length.
    """
    words = split_words(texts)
    row_indices = _word_row_indices(words)
    byte_vectors = _byte_index_vectors()
    pooled = np.zeros((len(texts), POOLED_DIMENSIONS), np.float32)
    for text_index, (start, end) in enumerate(itertools.pairwise(words.bounds)):
        hashes = words.hashes[start:end]
        byte_counts = [
            np.bincount(values[start:end], minlength=256)
            for values in (words.first_bytes, words.last_bytes)
        ]
        repeats = [
            np.count_nonzero(sequence[1:] == sequence[:-1])
            for sequence in (np.sort(hashes), hashes)
        ]
        sums = [
            context_vectors.take(row_indices[start:end], axis=0).sum(axis=0),
            np.concatenate(byte_counts) @ byte_vectors,
            repeats,
        ]
        pooled[text_index, :-1] = np.concatenate(sums) / (len(hashes) + _PRIOR_WORDS)
        pooled[text_index, -1] = np.log1p(len(hashes)) / 10
    return pooled


def _word_row_indices(words: Words) -> np.ndarray:
    return (words.hashes >> (64 - _ROW_BITS)).astype(np.int64)


def _byte_index_vectors() -> np.ndarray:
    """Return a unit-length random sign vector for each first-byte value, followed by one for each last-byte value."""
    bits = mix64(np.arange(1, 513, dtype=np.uint64) * HASH_INCREMENT)[
        :, None
    ] >> np.arange(_SPELLING_DIMENSIONS, dtype=np.uint64)
    return (1 - 2.0 * (bits & 1)) / np.sqrt(_SPELLING_DIMENSIONS)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(ROWS * DIMENSIONS, np.int64)
    for batch in iter_row_slices(batches):
        words = split_words(batch["text"])
        has_previous = np.ones(len(words.hashes) + 1, bool)
        has_previous[words.bounds] = False
        right = np.flatnonzero(has_previous)
        row_offsets = _word_row_indices(words) * DIMENSIONS
        # A word has separate index vectors as a left and a right neighbour, each with +/-1 at hashed positions.
        for side, (word_indices, neighbour_indices) in enumerate(
            [(right, right - 1), (right - 1, right)]
        ):
            row_start = row_offsets[word_indices]
            bits = words.hashes[neighbour_indices].view(np.int64)
            for entry in range(side * _NONZEROS, (side + 1) * _NONZEROS):
                np.add.at(
                    sums,
                    row_start + ((bits >> entry * _DIMENSION_BITS) & (DIMENSIONS - 1)),
                    (-1) ** entry,
                )
    stripes = sums.reshape(_STRIPES, -1)
    for stripe in np.flatnonzero(stripes.any(axis=1)):
        yield _stripe_row(stripe, stripes[stripe])


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for stripe, sums in zip(batch["stripe"].to_pylist(), batch["sums"]):
            totals[stripe] += sums.values.to_numpy()
    return itertools.starmap(_stripe_row, totals.items())


def _stripe_row(stripe: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"stripe": pa.array([stripe], pa.int32()), "sums": from_matrix(sums[None])}
    )
