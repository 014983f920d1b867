"""Catalog sharding and query routing.

A catalog that fits within ``VECTOR_BYTES`` is broadcast as a single shard. A larger one is split into
shards of that size, and each query is joined with only the shards that it requests.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playfactor.kernels.arrow import slice_batches
from playfactor.kernels.merge import merge_sorted
from playfactor.kernels.shard import Shard
from playfactor.kernels.top_k import (
    SEARCH_CONTROL_COLUMNS,
    batch_by_probe_count,
    get_unresolved_thresholds,
    top_tracks,
)
from playfactor.runtime.limits import VECTOR_BYTES, row_bytes
from playfactor.runtime.parallel import task_count
from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import create_local_dataframe, extend_schema

# Maximum number of list entries, and of requests, per kernel call.
_MAX_ENTRIES_PER_BATCH = 1_000_000
_MAX_REQUESTS_PER_BATCH = 20_000

# Maximum number of list entries per full shard scan. The scan keeps several candidate tracks per entry.
_MAX_ENTRIES_PER_SCAN = 250_000

# Kernel calls per shard replica. Requests beyond that go to another replica.
_CALLS_PER_REPLICA = 8

# Requests are mostly four-byte values, which ``row_bytes`` overestimates by a factor of two.
_REQUEST_MEMORY_FACTOR = 2


class Kernel(NamedTuple):
    """A function applied to a request batch and a shard, with its output schema and batch size."""

    answer: Callable[[pa.RecordBatch, Shard], pa.RecordBatch]
    schema: StructType
    requests_at_once: int = _MAX_REQUESTS_PER_BATCH

    def answers(
        self, batches: Iterable[pa.RecordBatch], shard: Shard
    ) -> Iterator[pa.RecordBatch]:
        """Process any number of requests in batches of bounded size."""
        for batch in slice_batches(batches, self.requests_at_once):
            yield from (
                self.answer(sub_batch, shard)
                for sub_batch in batch_by_probe_count(batch)
            )


class ShardLayout(NamedTuple):
    """Tracks with their assigned ``shard``, and the first and last shard of each track group."""

    tracks: DataFrame
    first_shards: np.ndarray
    last_shards: np.ndarray


def key_columns(requests: DataFrame) -> list[str]:
    """Return the pass-through columns of a search. The first one identifies the query."""
    return [
        name
        for name in requests.columns
        if name not in (*SEARCH_CONTROL_COLUMNS, "shard", "entries")
    ]


def _request_batch_size(k: int) -> int:
    return min(_MAX_REQUESTS_PER_BATCH, math.ceil(_MAX_ENTRIES_PER_BATCH / k))


def _split_scan_batches(requests: pa.RecordBatch, k: int) -> Iterable[pa.RecordBatch]:
    """Split full-scan requests into batches. Cell requests are not split, because each call has a per-cell overhead."""
    return (
        [requests]
        if "cells" in requests.column_names
        else slice_batches([requests], math.ceil(_MAX_ENTRIES_PER_SCAN / k))
    )


def top_k_kernel(
    queries: DataFrame, tracks: DataFrame, k: int, fields: Sequence[str]
) -> Kernel:
    """Build a kernel that returns each query's ``entries``: the ``fields`` and ``score`` of its top ``k`` tracks."""
    if k < 1:
        raise ValueError(f"lists must have at least one place, not {k}")
    dtypes = dict(tracks.dtypes)
    entry_schema = ", ".join(f"{name} {dtypes[name]}" for name in fields)
    return Kernel(
        lambda requests, shard: pa.concat_batches(
            [
                top_tracks(batch, shard, k, fields)
                for batch in _split_scan_batches(requests, k)
            ]
        ),
        extend_schema(
            queries.select(key_columns(queries)),
            f"entries array<struct<{entry_schema}, score double>>",
        ),
        _request_batch_size(k),
    )


def floor_kernel(
    queries: DataFrame,
    k: int,
    other_norm: float = math.inf,
    last_small_id: float = -math.inf,
) -> Kernel:
    """Build a kernel that finds queries needing other shards, and their score ``floor``; see ``get_unresolved_thresholds``."""

    def compute_thresholds(requests: pa.RecordBatch, shard: Shard) -> pa.RecordBatch:
        batches = _split_scan_batches(requests, k)
        return pa.concat_batches(
            [
                get_unresolved_thresholds(batch, shard, k, other_norm, last_small_id)
                for batch in batches
            ]
        )

    return Kernel(
        compute_thresholds,
        extend_schema(queries.select(key_columns(queries)[0]), "floor double"),
        _request_batch_size(k),
    )


def assign_shards(
    tracks: DataFrame, group: str, group_ids: Sequence[int], group_sizes: Sequence[int]
) -> ShardLayout:
    """Map track groups to consecutive byte ranges of ``group_sizes`` and split the combined range into shards.

    A track's offset within its group is a hash, so no sort is needed and an oversized group simply spans several
    shards. Callers must keep the number of groups bounded, since the group table is broadcast.
    """
    spark = tracks.sparkSession
    shard_bytes = VECTOR_BYTES.of(spark)
    ends = np.cumsum(group_sizes)
    starts = ends - group_sizes
    extents = create_local_dataframe(
        spark,
        zip(group_ids, starts, group_sizes),
        f"{group} int, _start bigint, _size bigint",
    )
    sharded = (
        tracks.join(broadcast(extents), group)
        .withColumn(
            "shard",
            expr(f"int((_start + pmod(xxhash64(id), _size)) div {shard_bytes})"),
        )
        .drop("_start", "_size")
    )
    return ShardLayout(sharded, starts // shard_bytes, (ends - 1) // shard_bytes)


def broadcast_shard(tracks: DataFrame, scratch: Scratch) -> Broadcast:
    """Broadcast tracks as one shard. The caller must have checked their ``row_bytes`` against ``VECTOR_BYTES``."""
    return scratch.broadcast(Shard(tracks.toArrow()))


def query_broadcast_shard(
    shard: Broadcast, requests: DataFrame, kernel: Kernel
) -> DataFrame:
    """Run every request against one broadcast shard, without a shuffle."""

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel.answers([batch], shard.value)

    return requests.mapInArrow(query_partition, kernel.schema)


def query_shards(
    tracks: DataFrame, requests: DataFrame, kernel: Kernel, spread_by: str
) -> DataFrame:
    """Run every request against the tracks with the same ``shard``; ``requests`` is read twice.

    Shards are replicated in proportion to their load, and requests are hashed to replicas on ``spread_by``.
    A hot shard is therefore served by many tasks, and a shard with no requests is never shuffled.
    """
    spark = requests.sparkSession
    shard_loads = (
        requests.groupBy("shard")
        .agg(F.count("*"), F.sum(row_bytes(requests)))
        .collect()
    )
    requests_per_task = max(
        sum(count for _, count, _ in shard_loads) // task_count(spark),
        kernel.requests_at_once,
    )
    max_requests = min(requests_per_task, kernel.requests_at_once * _CALLS_PER_REPLICA)
    max_bytes = _REQUEST_MEMORY_FACTOR * VECTOR_BYTES.of(spark)
    replica_counts = {
        shard: math.ceil(max(count / max_requests, size / max_bytes))
        for shard, count, size in shard_loads
    }
    tile_offsets = np.cumsum([0, *replica_counts.values()])
    num_tasks = int(np.clip(tile_offsets[-1], 1, 4 * task_count(spark)))

    def partition_by_tile(df: DataFrame, replica_id: Column) -> DataFrame:
        tiles = create_local_dataframe(
            spark,
            zip(replica_counts, replica_counts.values(), tile_offsets),
            "shard int, _copies int, _first int",
        )
        return (
            df.join(broadcast(tiles), "shard")
            .withColumn("_copy", replica_id)
            .withColumn("_tile", col("_first") + col("_copy"))
            .drop("shard", "_copies", "_first", "_copy")
            .repartitionById(num_tasks, "_tile")
        )

    empty_result = to_arrow_schema(kernel.schema).empty_table()

    def query_tile(tile_requests: pa.Table, tile_tracks: pa.Table) -> pa.Table:
        if not (len(tile_requests) and len(tile_tracks)):
            return empty_result
        shard = Shard(tile_tracks.drop_columns("_tile"))
        return pa.Table.from_batches(
            kernel.answers(
                tile_requests.drop_columns("_tile").combine_chunks().to_batches(), shard
            )
        )

    partitioned_requests = partition_by_tile(
        requests, pmod(F.hash(spread_by), col("_copies"))
    )
    replicated_tracks = partition_by_tile(
        tracks, expr("explode(sequence(0, _copies - 1))")
    )
    return (
        partitioned_requests.groupBy("_tile")
        .cogroup(replicated_tracks.groupBy("_tile"))
        .applyInArrow(query_tile, kernel.schema)
    )


def merge_lists(parts: DataFrame, k: int) -> DataFrame:
    """Merge each query's per-shard ``entries`` into its overall top ``k``.

    Lists are shuffled as arrays. A window function would sort ``k`` times as many rows.
    """
    query_col = parts.columns[0]
    batch_size = _request_batch_size(k)
    by_query = parts.repartition(query_col).sortWithinPartitions(query_col)
    return by_query.mapInArrow(
        lambda batches: merge_sorted(slice_batches(batches, batch_size), k),
        parts.schema,
    )


def attach_top_candidates(requests: DataFrame, parts: DataFrame, k: int) -> DataFrame:
    """Add each request's top ``k`` entries from ``parts`` as ``rivals``, for the task that builds its final list."""
    query_col = key_columns(requests)[0]
    candidates = merge_lists(
        parts.select(query_col, "entries").where("size(entries) > 0"), k
    )
    return requests.join(
        candidates.withColumnRenamed("entries", "rivals").hint("merge"),
        query_col,
        "left",
    )


def explode_entries(lists: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row per entry, with its fields and its 1-based position ``pos``."""
    keys = key_columns(lists)
    entries = lists.select(*keys, posexplode("entries").alias("place", "entry"))
    return entries.select(*keys, expr("place + 1 AS pos"), "entry.*")
