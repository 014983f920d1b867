"""Exact maximum inner product search over a catalog of any size.

A track's score is bounded by its norm times the query's norm. The highest-norm vectors form the head
shard, which every query searches first. The scores found there are used to prune shards whose norms
are too small, and the query is joined with the remaining shards only (following Teflioudi, Gemulla
and Mykytiuk, SIGMOD 2015). Scores are computed as matrix products and never materialized as rows.

Most results come from the head, so the final top-k merge runs there and only tail candidates are shuffled.
"""

import copy
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)

from playfactor.functions.vectors import norm
from playfactor.kernels.standing import tracks_ahead
from playfactor.model import LIST_LENGTH
from playfactor.operators import shards
from playfactor.operators.skew import skew_safe_join
from playfactor.runtime.limits import VECTOR_BYTES, row_bytes
from playfactor.runtime.parallel import task_count, tasks_per_action
from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import extend_schema

# Buckets norms into bands about 2% wide, largest first and zero last. The range of a double bounds the band count.
_NORM_BAND_EXPR = "int(coalesce(floor(-32 * log2(norm)), 100000))"

# Norms are scaled up by this factor, so that floating-point error never prunes a required shard.
_NORM_MARGIN = 1 + 1e-9

# All tracks tie for a zero query vector, so its results are the smallest ids. Keeping this many of
# them in the head lets such a query skip the tail shards.
_SMALLEST_IDS = 2_000

# Number of targets sent to a shard as one batch, so that a user's targets can share a single scan of it.
_TARGETS_PER_RUN = 256


class _Sharded(NamedTuple):
    """A catalog too large for one task. Shard 0 is the head, and the tail shards follow by descending norm."""

    tracks: DataFrame
    tail_norms: list[float]
    last_small_id: int

    @classmethod
    def of(cls, tracks: DataFrame, tracks_per_shard: int) -> "_Sharded":
        banded = tracks.withColumn("norm", norm("features")).withColumn(
            "band", expr(_NORM_BAND_EXPR)
        )
        band_stats = banded.groupBy("band").agg(F.sum(row_bytes(tracks)), F.max("norm"))
        bands, band_bytes, max_norms = zip(*sorted(band_stats.collect()))
        layout = shards.assign_shards(banded, "band", bands, band_bytes)
        first_bands = np.searchsorted(
            layout.last_shards, np.arange(1, layout.last_shards[-1] + 1)
        )

        small_ids = (
            tracks.select("id")
            .orderBy("id")
            .limit(min(_SMALLEST_IDS, 1 + tracks_per_shard // 2))
        )
        last_small_id = small_ids.agg(F.max("id")).first()[0]
        shard = when(col("id") <= last_small_id, 0).otherwise(col("shard"))
        sharded_tracks = layout.tracks.select(*tracks.columns, shard.alias("shard"))
        return cls(
            sharded_tracks, [max_norms[band] for band in first_bands], last_small_id
        )

    def visits(self, queries: DataFrame, threshold_col: str) -> DataFrame:
        """Replicate each query for every tail ``shard`` whose score upper bound reaches ``threshold_col``."""
        max_norms = expr(
            f"array({', '.join(f'{value * _NORM_MARGIN!r}D' for value in self.tail_norms)})"
        )
        required_norm = coalesce(try_divide(threshold_col, norm("features")), lit(0.0))
        margins = zip_with(
            max_norms,
            array_repeat(required_norm, len(self.tail_norms)),
            lambda x, y: x - y,
        )
        candidate_shards = transform(
            F.filter(margins, lambda margin: margin >= 0), lambda _, index: index + 1
        )
        return queries.withColumn("shard", explode(candidate_shards))


class Catalog:
    """A reusable index of track vectors for exact search.

    ``tracks`` must have unique ``id`` values, ``features``, and any extra ``fields`` to include in result entries.
    """

    def __init__(self, tracks: DataFrame, scratch: Scratch, fields: Sequence[str] = ()):
        self._spark = tracks.sparkSession
        self._scratch = scratch
        self._fields = ["id", *fields]
        self._tracks = tracks.select(*self._fields, "features")
        self.size, size_in_bytes = self._tracks.agg(
            count("*"), F.sum(row_bytes(self._tracks))
        ).first()

        max_bytes = VECTOR_BYTES.of(self._spark)
        self._sharded, head = None, self._tracks
        if self.size and size_in_bytes > max_bytes:
            self._sharded = _Sharded.of(
                self._tracks, self.size * max_bytes // size_in_bytes
            )
            head = self._sharded.tracks.filter("shard = 0").drop("shard")
        self._head = shards.broadcast_shard(head, scratch)

    def within(self, scratch: Scratch) -> "Catalog":
        """Return a shallow copy that reuses this index but stores intermediate search tables in ``scratch``."""
        clone = copy.copy(self)
        clone._scratch = scratch
        return clone

    def top(
        self,
        queries: DataFrame,
        k: int = LIST_LENGTH,
        excluded: DataFrame | None = None,
        durable: bool = False,
    ) -> DataFrame:
        """Replace each query's ``features`` with ``entries``, its top ``k`` tracks; ties go to the smaller id.

        The first column other than ``features`` must identify the query, and the rest are passed through.
        ``excluded`` has that key column and ``track_num_id``; those tracks are removed before taking the top ``k``.

        With ``durable``, the results outlive the scratch space without being written. Only the head shard's
        requests are retained, and the results are computed from them on read.
        """
        kernel = shards.top_k_kernel(queries, self._tracks, k, self._fields)
        exclusions = None if excluded is None else self._bans_per_shard(excluded)
        if self._sharded is None:
            return self._search_head(queries, exclusions, kernel, durable)

        queries, query_key, sharded = (
            self._scratch.table(queries),
            shards.key_columns(queries)[0],
            self._sharded,
        )
        max_tail_norm = max(sharded.tail_norms, default=0.0) * _NORM_MARGIN
        threshold_kernel = shards.floor_kernel(
            queries, k, max_tail_norm, sharded.last_small_id
        )
        thresholds = self._scratch.table(
            self._search_head(queries, exclusions, threshold_kernel)
        )
        if thresholds.isEmpty():
            return self._search_head(queries, exclusions, kernel, durable)

        requests = _with_exclusions(
            sharded.visits(queries.join(thresholds, query_key), "floor"), exclusions
        )
        tail_candidates = shards.query_shards(
            sharded.tracks, requests, kernel, query_key
        )
        final_queries = shards.attach_top_candidates(
            queries.join(thresholds, query_key, "left"), tail_candidates, k
        )
        return self._search_head(final_queries, exclusions, kernel, durable)

    def count_ahead(self, targets: DataFrame) -> DataFrame:
        """Replace ``features`` with ``ahead``, the number of tracks outscoring the target; other ties count as 0.5.

        ``targets`` has ``user_num_id``, that user's ``features``, ``track_num_id`` and its ``score``.
        Range partitioning and sorting colocate a user's targets while still splitting hot users across partitions.
        """
        key_cols = shards.key_columns(targets)
        sort_cols = ["user_num_id", "track_num_id"]
        batched = (
            self._scratch.table(targets)
            .repartitionByRange(task_count(self._spark), *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn(
                "run", expr(f"monotonically_increasing_id() div {_TARGETS_PER_RUN}")
            )
        )
        kernel = shards.Kernel(
            tracks_ahead, extend_schema(batched.drop("features"), "ahead double")
        )
        if self._sharded is None:
            return shards.query_broadcast_shard(self._head, batched, kernel).drop("run")

        batched = self._scratch.table(batched)
        head_counts = shards.query_broadcast_shard(
            self._head, batched.repartition(task_count(self._spark), "run"), kernel
        )
        tail_counts = shards.query_shards(
            self._sharded.tracks, self._sharded.visits(batched, "score"), kernel, "run"
        )
        return (
            head_counts.unionByName(tail_counts)
            .groupBy(*key_cols)
            .agg(F.sum("ahead").alias("ahead"))
        )

    def _search_head(
        self,
        queries: DataFrame,
        exclusions: DataFrame | None,
        kernel: shards.Kernel,
        durable: bool = False,
    ) -> DataFrame:
        requests = _with_exclusions(
            queries.withColumn("shard", lit(0)), exclusions
        ).drop("shard")
        if durable:
            requests = self._scratch.result_with_broadcasts(requests)
        return shards.query_broadcast_shard(
            self._head, requests.repartition(tasks_per_action(self._spark)), kernel
        )

    def _bans_per_shard(self, excluded: DataFrame) -> DataFrame:
        """Group excluded ids by query and shard, so each set is bounded by the shard size, even for long histories."""
        if self._sharded is None:
            assigned = excluded.withColumn("shard", lit(0))
        else:
            assigned = skew_safe_join(
                excluded,
                {
                    "track_num_id": self._sharded.tracks.selectExpr(
                        "id AS track_num_id", "shard"
                    )
                },
            )
        exclusions = assigned.groupBy(assigned.drop("track_num_id").columns).agg(
            collect_set("track_num_id").alias("banned")
        )
        return exclusions if self._sharded is None else self._scratch.table(exclusions)


def _with_exclusions(requests: DataFrame, exclusions: DataFrame | None) -> DataFrame:
    return (
        requests
        if exclusions is None
        else requests.join(exclusions, exclusions.drop("banned").columns, "left")
    )
