"""Least-squares solvers for one side of a factor model, with the other side held fixed.

Training, warm starts and fold-in all use this step. Its input is ``pairs`` of ``(id, partner,
weight, repeats)``: the id of the vector to solve for, the id of a fixed vector, and the summed
count and number of the positive rows between the two. Aggregating duplicate rows into pairs is exact.

Call ``fix`` on the other side first; this computes its Gramian once for all tasks and any number of solves.
A solve returns ``(id, positive_rows, features)``; its ``element_type`` is ``float`` or ``double``.
Within a fit, ``advance`` returns the solution in the format that is cheapest to pass to the next ``fix``.
Two linked join solvers can also exchange vectors through ``hand_on``, without materializing them in between.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, posexplode

from playfactor.kernels import parcels
from playfactor.kernels.arrow import ArrowColumn, from_matrix, slice_batches, to_matrix
from playfactor.kernels.least_squares import FixedSide, Histories, Objective
from playfactor.model import Hyperparameters
from playfactor.operators.moments import gramian, sum_by_index
from playfactor.operators.skew import skew_safe_join
from playfactor.runtime.limits import HOT_KEY_ROWS, VECTOR_BYTES
from playfactor.runtime.parallel import task_count, tasks_per_action
from playfactor.runtime.scratch import Scratch

_NUMPY_TYPES = {"float": np.float32, "double": np.float64}

# With two concurrent shuffle-based fits, one uses the cores while the other is between stages.
MIN_CONCURRENT_SOLVES = 2

# Below this value of pairs * rank, start-up overhead dominates a task.
_MIN_TASK_WORK = 1_500_000

# Above this many pairs, retrying a failed task is too expensive.
_MAX_PAIRS_PER_TASK = 5_000_000

# Blocks with fewer pairs than this are combined into shared tasks.
_MIN_PAIRS_PER_TASK = 50_000

# In-memory size of one packed history entry.
_PAIR_BYTES = 8

# Each block's histories are aggregated in this many parts, so even a few blocks yield many small tasks.
_PARTS_PER_BLOCK = 8

# A task loads a whole part into memory, so more parts are used if each would exceed this many pairs.
_MAX_PAIRS_PER_PART = 500_000

# A multi-iteration job retains at most this multiple of ``VECTOR_BYTES`` in shuffle files per core.
_SHUFFLE_HEADROOM_FACTOR = 4

# Spark re-plans a job after every stage, which gets slow for long jobs.
_MAX_ITERATIONS_PER_JOB = 5

_PAYLOAD_SCHEMA = "block int, parcel binary"

# Vectors neither repeat nor compress, so disable Parquet dictionary encoding and compression.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

# Sort to make the summation order independent of partitioning.
_HISTORY_EXPR = "sort_array(collect_list(IF(repeats > 0, struct(partner, weight, repeats), NULL))) AS history"


def merge_pairs(rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys`` into the summed count (``weight``) and the number of positive counts (``repeats``)."""
    count = col("count").cast("double")
    return rows.groupBy(*keys).agg(
        F.sum(count).alias("weight"), count_if(count > 0).alias("repeats")
    )


def single_pairs(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the same result as ``merge_pairs`` without a shuffle. Rows must be unique on ``keys``."""
    return rows.selectExpr(
        *keys, "double(count) AS weight", "IF(count > 0, 1L, 0L) AS repeats"
    )


def vector_bytes(num_vectors: int, rank: int) -> int:
    """Return the size in bytes of ``num_vectors`` double-precision vectors, including their ids."""
    return num_vectors * 8 * (rank + 1)


def can_broadcast(spark: SparkSession, num_vectors: int, rank: int) -> bool:
    """Return whether ``num_vectors`` vectors fit within ``VECTOR_BYTES``."""
    return vector_bytes(num_vectors, rank) <= VECTOR_BYTES.of(spark)


def max_concurrent_solves(
    spark: SparkSession, num_vectors: int, rank: int, requested: int
) -> int:
    """Return how many ``requested`` solves can run concurrently with all their fixed sides within ``VECTOR_BYTES``."""
    return max(
        1,
        min(
            requested, VECTOR_BYTES.of(spark) // vector_bytes(max(num_vectors, 1), rank)
        ),
    )


class FixedFactors(NamedTuple):
    """The fixed side, as a broadcast ``FixedSide`` or a materialized table, and its objective."""

    vectors: Broadcast | DataFrame
    objective: Objective


class RoutedFactors(NamedTuple):
    """The fixed side as payloads keyed by destination block. Any partial Gramians in them add to ``objective``."""

    parcels: DataFrame
    objective: Objective


def _result_schema(id_type: str, element_type: str) -> str:
    return f"id {id_type}, positive_rows bigint, features array<{element_type}>"


def _build_result_table(
    ids: ArrowColumn, positive_rows: np.ndarray, vectors: np.ndarray, element_type: str
) -> pa.Table:
    features = from_matrix(vectors.astype(_NUMPY_TYPES[element_type]))
    return pa.table(
        {
            "id": ids,
            "positive_rows": positive_rows.astype(np.int64),
            "features": features,
        }
    )


class BroadcastSolver:
    """Solver for a fixed side that passes ``can_broadcast``. Each solve is one shuffle-free pass over the histories.

    A history has at most one entry per fixed vector, so the same check also bounds the largest history.
    """

    def __init__(self, pairs: DataFrame, pair_count: int | None = None):
        self._spark = pairs.sparkSession
        self._pair_count = pair_count
        self._partitions = max(
            task_count(self._spark), (pair_count or 0) // _MAX_PAIRS_PER_TASK
        )
        self._histories = (
            pairs.repartition(self._partitions, "id")
            .groupBy("id")
            .agg(expr(_HISTORY_EXPR))
        )

    def cache(self, scratch: Scratch) -> None:
        """Eagerly cache the histories for reuse across solves."""
        scratch.cache(self._histories).count()

    @staticmethod
    def fix(
        vectors: DataFrame, params: Hyperparameters, scratch: Scratch
    ) -> FixedFactors:
        """Sort, rotate and broadcast ``(id, features)``, so that tasks do not repeat the preprocessing."""
        table = vectors.selectExpr("id", "features").toArrow()
        fixed_side = FixedSide.whole(table, params.rank, params.reg_param, params.alpha)
        return FixedFactors(scratch.broadcast(fixed_side), fixed_side.objective)

    def solve(self, fixed: FixedFactors, element_type: str) -> DataFrame:
        """Solve for the factor vector of every id."""
        fixed_side = fixed.vectors

        def solve_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                histories = Histories(batch["history"], fixed_side.value)
                yield from _build_result_table(
                    batch["id"],
                    histories.positive_rows,
                    histories.solve(),
                    element_type,
                ).to_batches()

        coalesced = self._histories.coalesce(self._tasks(fixed.objective.rank))
        return coalesced.mapInArrow(
            solve_partition, _result_schema(dict(coalesced.dtypes)["id"], element_type)
        )

    advance = solve

    def _tasks(self, rank: int) -> int:
        """Return the task count, targeting twice this solve's cluster share to use cores that other fits leave idle."""
        if self._pair_count is None:
            return self._partitions
        target_tasks = min(
            self._pair_count * rank // _MIN_TASK_WORK, 2 * tasks_per_action(self._spark)
        )
        return max(2, target_tasks, self._pair_count // _MAX_PAIRS_PER_TASK)


class Blocking(NamedTuple):
    """The block and task counts that a shuffle-based solve uses to partition both ids and their partners."""

    blocks: int
    tasks: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        num_blocks: int,
        pair_count: int,
        num_cores: int,
        exclusive: bool = True,
    ) -> "Blocking":
        """Create a blocking with at least ``num_blocks`` blocks and at least one per core.

        An ``exclusive`` solve is rounded up to full task waves. Otherwise concurrent solves fill its last wave,
        and extra blocks would only increase vector replication.
        """
        num_blocks = (
            num_cores * math.ceil(num_blocks / num_cores)
            if exclusive
            else max(num_blocks, num_cores)
        )
        return cls(
            num_blocks,
            min(num_blocks, max(task_count(spark), pair_count // _MIN_PAIRS_PER_TASK)),
        )

    def home(self, df: DataFrame, key: str) -> Column:
        """Hash the ``key`` column to a block id. For numeric keys, this matches ``parcels.get_block_ids``."""
        numeric_key = (
            f"xxhash64({key})" if dict(df.dtypes)[key] == "string" else f"bigint({key})"
        )
        prime = parcels.HASH_PRIME
        factor = parcels.HASH_FACTOR
        return expr(
            f"int(pmod({numeric_key}, {prime}) * {factor} % {prime} % {self.blocks})"
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition rows by their ``block`` id."""
        return df.repartitionById(self.tasks, "block")


def fewest_blocks(
    pairs: DataFrame, pair_count: int, rank: int, element_type: str, max_bytes: int
) -> int:
    """Estimate the fewest blocks that keep each block's histories and distinct partner vectors within ``max_bytes``.

    A vector is shuffled once to each block that needs it, so fewer blocks mean less shuffle traffic.
    """
    bytes_per_vector = rank * np.dtype(_NUMPY_TYPES[element_type]).itemsize + 8
    min_blocks = max(1, math.ceil(pair_count / _MAX_PAIRS_PER_TASK))
    max_blocks = math.ceil(pair_count * (bytes_per_vector + _PAIR_BYTES) / max_bytes)
    if max_blocks <= min_blocks:
        return min_blocks
    candidates = np.unique(
        np.geomspace(min_blocks, max_blocks, 32).round().astype(int)
    ).tolist()
    partner_counts = pairs.groupBy("partner").count()
    expected_vectors = partner_counts.selectExpr(
        [f"nvl(sum(1 - pow(1 - 1D / {n}, count)), 0)" for n in candidates]
    ).first()
    block_sizes = {
        n: num_vectors * bytes_per_vector + pair_count * _PAIR_BYTES / n
        for n, num_vectors in zip(candidates, expected_vectors)
    }
    return min(
        (n for n, size in block_sizes.items() if size <= max_bytes), default=max_blocks
    )


def solves_per_job(
    spark: SparkSession,
    num_blocks: int,
    num_vectors: int,
    rank: int,
    element_type: str,
    num_cores: int,
) -> int:
    """Return how many solves can be chained in one job if each shuffles ``num_vectors`` vectors on ``num_cores`` cores.

    A job retains all its shuffle files until it ends, and each block holds a Gramian from every other block.
    """
    max_bytes = VECTOR_BYTES.of(spark)
    if vector_bytes(num_blocks * rank, rank) > max_bytes:
        return 1
    iteration_bytes = (
        2 * max(num_vectors, 1) * rank * np.dtype(_NUMPY_TYPES[element_type]).itemsize
    )
    return 2 * min(
        max(1, _SHUFFLE_HEADROOM_FACTOR * max_bytes * num_cores // iteration_bytes),
        _MAX_ITERATIONS_PER_JOB,
    )


class JoinSolver:
    """Solver for a fixed side of any size. Each block of histories receives only the vectors it needs, as payloads.

    An id with more than ``HOT_KEY_ROWS`` pairs is split by partner block. Partial normal equations are computed
    in those blocks and summed, so no task ever holds the full history of a hot user or track.
    """

    def __init__(self, pairs: DataFrame, blocking: Blocking, scratch: Scratch):
        self._blocking = blocking
        self._id_type = dict(pairs.dtypes)["id"]
        num_blocks = blocking.blocks
        hot_keys = scratch.table(
            pairs.groupBy("id")
            .count()
            .filter(col("count") > HOT_KEY_ROWS.of(scratch.spark))
        )
        pairs = pairs.withColumn("home", blocking.home(pairs, "id"))
        has_hot_keys = not hot_keys.isEmpty()
        parts_per_block = max(
            _PARTS_PER_BLOCK,
            math.ceil(pairs.count() / num_blocks / _MAX_PAIRS_PER_PART),
        )
        num_tasks = min(
            num_blocks * parts_per_block, max(num_blocks, task_count(scratch.spark))
        )

        def pack_pairs(rows: DataFrame, *keys: str) -> DataFrame:
            part = expr(
                f"int(block * {parts_per_block} + pmod(xxhash64(id), {parts_per_block})) AS part"
            )
            partitioned = rows.select(
                part, *keys, "partner", "weight", "repeats"
            ).repartitionById(num_tasks, "part")
            return partitioned.groupBy("part").applyInArrow(
                pack_histories, _PAYLOAD_SCHEMA
            )

        def pack_histories(key: tuple, rows: pa.Table) -> pa.Table:
            return parcels.pack_histories(
                key[0].as_py() // parts_per_block, rows.drop_columns("part")
            )

        def build_requests(histories: pa.Table) -> pa.Table:
            return parcels.build_partner_requests(histories, num_blocks)

        regular_pairs = (
            skew_safe_join(pairs, {"id": hot_keys}, "left_anti")
            if has_hot_keys
            else pairs
        )
        histories = scratch.table(
            pack_pairs(regular_pairs.withColumnRenamed("home", "block"), "id"),
            _UNCOMPRESSED_WRITE_OPTIONS,
        )
        requests = (
            blocking.dealt(histories)
            .groupBy("block")
            .applyInArrow(build_requests, _PAYLOAD_SCHEMA)
        )
        if has_hot_keys:
            hot_pairs = skew_safe_join(pairs, {"id": hot_keys}, "left_semi").withColumn(
                "block", blocking.home(pairs, "partner")
            )
            requests = requests.unionByName(pack_pairs(hot_pairs, "home", "id"))
        self._stored_histories = histories
        self._stored_orders = scratch.table(requests, _UNCOMPRESSED_WRITE_OPTIONS)
        self._histories, self._orders = map(
            blocking.dealt, (histories, self._stored_orders)
        )
        self._work = None

    def link(self, next_solver: "JoinSolver", scratch: Scratch) -> None:
        """Cache each block's histories, co-partitioned with the vector requests of ``next_solver``, for repeated solves."""
        histories = self._stored_histories.withColumn("is_order", lit(False))
        requests = next_solver._stored_orders.withColumn("is_order", lit(True))
        self._work = scratch.cache(
            self._blocking.dealt(histories.unionByName(requests))
        )
        self._work.count()
        self._histories, next_solver._orders = self._work.filter(
            "NOT is_order"
        ), self._work.filter("is_order")

    @staticmethod
    def fix(
        vectors: DataFrame, params: Hyperparameters, scratch: Scratch | None = None
    ) -> FixedFactors:
        """Materialize ``(id, features)`` and compute its Gramian. Omit ``scratch`` if it is already materialized.

        ``vectors`` may also be the output of the linked solver's ``advance``.
        """
        is_packed = "parcel" in vectors.columns
        vectors = vectors if is_packed else vectors.select("id", "features")
        materialized = (
            vectors
            if scratch is None
            else scratch.table(vectors, _UNCOMPRESSED_WRITE_OPTIONS)
        )
        if is_packed:
            partial_sums = materialized.select(
                posexplode("gramian").alias("place", "value")
            )
            gram_matrix = sum_by_index(partial_sums, (params.rank, params.rank))
        else:
            gram_matrix = gramian(materialized, params.rank)
        return FixedFactors(
            materialized.drop("gramian"),
            Objective(gram_matrix, params.reg_param, params.alpha),
        )

    def solve(
        self, fixed: FixedFactors | RoutedFactors, element_type: str
    ) -> DataFrame:
        """Solve for the factor vector of every id."""
        (payloads, objective), dtype = (
            self._delivered(fixed),
            _NUMPY_TYPES[element_type],
        )

        def solve_block(
            key: tuple, histories: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            return parcels.solve_block(
                key[0].as_py(), histories, incoming, objective, dtype
            )

        return self._rows(
            self._per_block(self._histories, payloads, solve_block), element_type
        )

    def advance(
        self, fixed: FixedFactors | RoutedFactors, element_type: str
    ) -> DataFrame:
        """Solve into payloads tagged with the linked solver's block ids, so they can be routed directly once read."""
        (payloads, objective), dtype = (
            self._delivered(fixed),
            _NUMPY_TYPES[element_type],
        )

        def solve_and_route(
            key: tuple, block_data: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            return parcels.solve_and_route(
                key[0].as_py(), block_data, incoming, objective, dtype
            )

        return self._per_block(
            self._work,
            payloads,
            solve_and_route,
            f"{_PAYLOAD_SCHEMA}, gramian array<double>",
        )

    def hand_on(
        self, fixed: FixedFactors | RoutedFactors, element_type: str
    ) -> RoutedFactors:
        """Solve for every vector and route the result to the linked solver as its fixed side, in a single stage."""
        (payloads, objective), dtype, num_blocks = (
            self._delivered(fixed),
            _NUMPY_TYPES[element_type],
            self._blocking.blocks,
        )

        def solve_and_serve(block_data: pa.Table, incoming: pa.Table) -> pa.Table:
            return parcels.solve_and_serve(
                block_data, incoming, objective, dtype, num_blocks
            )

        base_objective = Objective(
            np.zeros((objective.rank, objective.rank)),
            objective.reg_param,
            objective.alpha,
        )
        return RoutedFactors(
            self._per_block(self._work, payloads, solve_and_serve), base_objective
        )

    def _delivered(self, fixed: FixedFactors | RoutedFactors) -> RoutedFactors:
        if isinstance(fixed, RoutedFactors):
            return fixed
        vectors, objective = fixed
        if "parcel" in vectors.columns:
            return RoutedFactors(
                vectors.mapInArrow(parcels.forward, _PAYLOAD_SCHEMA), objective
            )
        vectors = vectors.withColumn("block", self._blocking.home(vectors, "id"))

        def serve_requests(requests: pa.Table, block_vectors: pa.Table) -> pa.Table:
            return parcels.serve_requests(requests, block_vectors, objective)

        return RoutedFactors(
            self._per_block(self._orders, vectors, serve_requests), objective
        )

    def _per_block(
        self,
        partitioned: DataFrame,
        incoming: DataFrame,
        func: Callable,
        schema: str = _PAYLOAD_SCHEMA,
    ) -> DataFrame:
        """Cogroup by block and apply ``func``. Alias ``partitioned``, as it may also appear in the plan of ``incoming``."""
        partitioned = partitioned.toDF(*partitioned.columns)
        incoming = self._blocking.dealt(incoming)
        return (
            partitioned.groupBy("block")
            .cogroup(incoming.groupBy("block"))
            .applyInArrow(func, schema)
        )

    def _rows(self, solved: DataFrame, element_type: str) -> DataFrame:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, positive_rows, features in (
                    payload.columns for payload in parcels.unpack(batch["parcel"])
                ):
                    yield from _build_result_table(
                        ids, positive_rows.to_numpy(), to_matrix(features), element_type
                    ).to_batches()

        return solved.select("parcel").mapInArrow(
            unpack, _result_schema(self._id_type, element_type)
        )
