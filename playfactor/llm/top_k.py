"""Exact top-k inner product search over sparse integer vectors, using term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks. Each task builds an inverted index
of one shard, scatter-adds each posting list, weighted by the block's queries, into a dense score array,
and selects each query's top k with a partial sort. The per-shard results are then merged. All scores are exact.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from playfactor.kernels.arrow import to_pairs
from playfactor.runtime.parallel import task_count

# Maximum number of scores accumulated at once, sized to fit in the CPU cache.
_MAX_ACCUMULATORS = 1 << 19

# Task startup overhead dominates when block postings times shard postings is below this threshold.
_MIN_TILE_WORK = 1 << 31

_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(
    vectors: DataFrame,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to ``(vec_id, terms, weights)``: the indices and values of nonzero ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Vectors may
    differ in length; missing components are treated as 0.
    """
    is_valid = forall(
        vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    quantized = transform(vector_column, lambda x: floor(x.cast("double") * scale))
    return (
        vectors.filter(col(id_column).isNotNull() & is_valid)
        .select(col(id_column).cast("bigint").alias("vec_id"), quantized.alias("steps"))
        .selectExpr(
            "vec_id",
            "array_compact(transform(steps, (step, place) -> if(step != 0, place, NULL))) AS terms",
            "array_remove(steps, 0L) AS weights",
        )
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_postings: int = 1 << 20,
    block_postings: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` candidates per query by highest inner product, as ``(query_id, rank, vec_id, score)``.

    Both inputs must be materialized ``(vec_id, terms, weights)`` rows as produced by ``quantize``, with no
    duplicate terms in a row. Ranks start at 1 and ties go to the smaller ``vec_id``. Zero and negative scores
    are included. Candidates are not deduplicated, and query rows with the same id are ranked together.
    Raises ``OverflowError`` if the weights are large enough for a score to overflow 64 bits.

    Each task holds up to about ``shard_postings`` candidate weights and ``block_postings`` query weights.
    Candidates are shuffled once per block and queries once per shard, so increase both as executor memory allows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_tasks = task_count(queries.sparkSession)
    num_blocks, num_shards = plan_grid(
        _count_postings(queries),
        _count_postings(candidates),
        block_postings,
        shard_postings,
        num_tasks,
    )

    def group_by_tile(
        vectors: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ):
        return (
            vectors.select("vec_id", "terms", "weights")
            .withColumn(
                bucket_column, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
            )
            .withColumn(
                replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            .selectExpr(
                f"shard * {num_blocks} + block AS tile", "vec_id", "terms", "weights"
            )
            .repartitionById(min(num_tasks, num_blocks * num_shards), "tile")
            .groupBy("tile")
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(block, shard, k, skip_own_id), _HIT_SCHEMA
        )

    hits = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def plan_grid(
    query_postings: int,
    candidate_postings: int,
    block_postings: int,
    shard_postings: int,
    num_tasks: int,
) -> tuple[int, int]:
    """Return the number of query blocks and candidate shards for the given posting counts.

    Each partition fits its size limit. Partitions are split further only to keep all tasks busy, with blocks
    and shards kept similar in size to minimize shuffle volume.
    """
    num_tiles = max(
        1, min(num_tasks, query_postings * candidate_postings // _MIN_TILE_WORK)
    )
    num_blocks = max(
        math.ceil(query_postings / block_postings),
        min(num_tiles, math.isqrt(num_tiles * query_postings // candidate_postings)),
    )
    return num_blocks, max(
        math.ceil(candidate_postings / shard_postings), num_tiles // num_blocks
    )


def _count_postings(vectors: DataFrame) -> int:
    return vectors.selectExpr("sum(size(terms) + 1)").first()[0] or 1


class _Postings(NamedTuple):
    """An inverted index. ``bounds`` holds the offsets of each term's posting list in ``rows`` and ``weights``."""

    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> "_Postings":
        rows, terms = to_pairs(vectors["terms"])
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        return cls(
            unique_terms,
            np.append(starts, len(order)),
            rows[order],
            to_pairs(vectors["weights"])[1][order],
        )

    def list_of(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[term_index], self.bounds[term_index + 1])
        return self.rows[span], self.weights[span]

    def largest_norm(self) -> float:
        return math.sqrt(
            np.bincount(self.rows, self.weights.astype(np.float64) ** 2).max(initial=1)
        )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    if not len(block) or not len(shard):
        return
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    postings = _Postings.of(shard)

    score_bound = postings.largest_norm() * _Postings.of(block).largest_norm()
    if score_bound >= 2**62:
        raise OverflowError("the weights are too large for exact 64-bit scores")
    score_type = np.int32 if score_bound < 2**30 else np.int64
    masked_score = np.iinfo(score_type).min

    batch_size = max(1, _MAX_ACCUMULATORS // len(shard))
    for start in range(0, len(block), batch_size):
        batch = block.slice(start, batch_size)
        query_ids = batch["vec_id"].to_numpy()
        scores = _accumulate_scores(
            _Postings.of(batch),
            postings,
            np.zeros((len(shard), len(batch)), score_type),
        )
        if skip_own_id:
            scores[query_ids[:, None] == vec_ids] = masked_score
        rows, cols = np.nonzero(
            _top_k_mask(scores, min(k, len(shard))) & (scores != masked_score)
        )
        yield pa.record_batch(
            [query_ids[rows], vec_ids[cols], scores[rows, cols].astype(np.int64)],
            _HIT_SCHEMA,
        )


def _accumulate_scores(
    queries: _Postings, candidates: _Postings, scores: np.ndarray
) -> np.ndarray:
    """Add each shared term's weight products to ``scores[candidate, query]`` and return the transpose."""
    _, query_indices, candidate_indices = np.intersect1d(
        queries.terms, candidates.terms, True, return_indices=True
    )
    for query_term_index, candidate_term_index in zip(query_indices, candidate_indices):
        query_rows, query_weights = queries.list_of(query_term_index)
        candidate_rows, candidate_weights = candidates.list_of(candidate_term_index)
        dense_query_weights = np.zeros(scores.shape[1], scores.dtype)
        dense_query_weights[query_rows] = query_weights
        scores[candidate_rows] += (
            candidate_weights.astype(scores.dtype)[:, None] * dense_query_weights
        )
    return np.ascontiguousarray(scores.T)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return is_above | (
        is_tied
        & (
            np.cumsum(is_tied, axis=1, dtype=np.int32)
            <= k - is_above.sum(axis=1, keepdims=True)
        )
    )
