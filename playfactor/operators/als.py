"""Implicit-feedback matrix factorization by alternating least squares.

The model matches MLlib's ``ALS(implicitPrefs=True)``. It is fitted here as a loop of DataFrame
jobs because MLlib sends all of a user's rows to one task, so a shared guest account causes severe
skew, and because MLlib cannot warm-start from existing vectors.
"""

import math
import threading
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from playfactor.functions.vectors import seeded_random_vector, zeros
from playfactor.model import KINDS, Dictionaries, FactorModel, Hyperparameters
from playfactor.operators.encoding import encode_known, fit_dictionary
from playfactor.operators.least_squares import (
    MIN_CONCURRENT_SOLVES,
    Blocking,
    BroadcastSolver,
    JoinSolver,
    can_broadcast,
    fewest_blocks,
    merge_pairs,
    single_pairs,
    max_concurrent_solves,
    solves_per_job,
)
from playfactor.operators.plays import filter_trainable
from playfactor.runtime.limits import SMALL_INPUT_ROWS, VECTOR_BYTES
from playfactor.runtime.parallel import run_concurrently
from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import short_lived_shuffles

_OTHER_SIDE = {"user": "track", "track": "user"}

_PAIR_COLUMNS = ("user_num_id", "track_num_id")

# A task holds its block's vector batches plus one copy, so a block may be this multiple of ``VECTOR_BYTES``.
_BLOCK_HEADROOM_FACTOR = 2

# Only these pairs count toward an interaction history and require a vector to be shuffled.
_POSITIVE_PAIR_FILTER = "repeats > 0"

# Returns the persistent table with the given name, computing it only if no earlier run has stored it.
CacheFn = Callable[[str, Callable[[], DataFrame]], DataFrame]


class TrainingSet:
    """Encoded plays, aggregated by (user, track) pair and partitioned once for reuse across fits, even concurrent ones.

    All ranks up to ``largest_rank`` share one partitioning. Without ``dictionaries``, each numeric id is cast
    to a string to serve as its raw id. Set ``pre_aggregated`` if the plays already have one row per pair.
    A materialized result of ``merge_pairs`` is used in place.
    """

    def __init__(
        self,
        encoded: DataFrame,
        dictionaries: Dictionaries | None,
        scratch: Scratch,
        largest_rank: int = 1,
        pre_aggregated: bool = False,
    ):
        self.spark = encoded.sparkSession
        self.pairs = encoded
        if "count" in encoded.columns:
            self.pairs = scratch.table(
                (single_pairs if pre_aggregated else merge_pairs)(
                    encoded, *_PAIR_COLUMNS
                )
            )
        self.dictionaries = dictionaries or Dictionaries(
            *scratch.tables(*map(self._spelled_out, KINDS))
        )
        tables = [
            self.pairs,
            self.pairs.filter(_POSITIVE_PAIR_FILTER),
            *self.dictionaries,
        ]
        self.pair_count, self._heard_count, *sizes = run_concurrently(
            self.spark, lambda table: table.count(), tables
        )
        self.sizes = dict(zip(KINDS, sizes))
        self._scratch = scratch
        self._largest_rank = largest_rank
        self._private_numbers = False
        self._solvers, self._blocks, self._cores = (
            {},
            {},
            self.spark.sparkContext.defaultParallelism,
        )
        self._alone = True
        self._locks = {name: threading.Lock() for name in ("solvers", "blocks")}

    @classmethod
    def from_plays(
        cls,
        plays: DataFrame,
        scratch: Scratch,
        largest_rank: int = 1,
        cache_fn: CacheFn | None = None,
    ) -> "TrainingSet":
        """Assign numeric ids to and encode the rows of ``plays`` that have both ids and a non-negative count.

        With ``cache_fn``, the dictionaries and pairs are persisted so later runs do not recompute them.
        """
        plays = filter_trainable(plays)

        def get_dictionary(kind: str) -> DataFrame:
            build_dictionary = partial(fit_dictionary, plays, kind, scratch, "bigint")
            return (
                cache_fn(f"{kind}_dictionary", build_dictionary)
                if cache_fn
                else build_dictionary()
            )

        dictionaries = Dictionaries(
            *run_concurrently(scratch.spark, get_dictionary, KINDS)
        )
        encoded = _maybe_cache_pairs(
            lambda: encode_known(plays, dictionaries), cache_fn
        )
        training = cls(encoded, dictionaries, scratch, largest_rank)
        training._private_numbers = True
        return training

    @classmethod
    def from_encoded(
        cls,
        encoded: DataFrame,
        scratch: Scratch,
        largest_rank: int = 1,
        cache_fn: CacheFn | None = None,
    ) -> "TrainingSet":
        """Build a training set from rows with both numeric ids and a non-negative count, preserving those ids."""
        valid_df = encoded.dropna().filter(col("count") >= 0)
        return cls(
            _maybe_cache_pairs(lambda: valid_df, cache_fn), None, scratch, largest_rank
        )

    def _spelled_out(self, kind: str) -> DataFrame:
        return (
            self.pairs.select(f"{kind}_num_id")
            .distinct()
            .selectExpr(f"string({kind}_num_id) AS {kind}_id", "*")
        )

    def model(self, vectors: FactorModel) -> FactorModel:
        """Build a self-contained model from vectors fitted on this training set."""
        return replace(
            attach_raw_ids(vectors, self.dictionaries),
            private_numbers=self._private_numbers,
        )

    def fits_at_once(self, max_fits: int) -> int:
        """Configure this training set for up to ``max_fits`` concurrent fits and return how many it supports.

        Broadcast fits share one memory budget. Shuffle-based fits share the cores, so each needs fewer
        blocks to keep the cluster busy, and each vector is replicated to fewer blocks.
        """
        if self._broadcasts(1):
            return max_concurrent_solves(
                self.spark, max(self.sizes.values()), self._largest_rank, max_fits
            )
        cores = self.spark.sparkContext.defaultParallelism
        fits_to_saturate = math.ceil(
            MIN_CONCURRENT_SOLVES
            * cores
            / self._fewest_blocks(self._largest_rank, "float")
        )
        concurrency = max(
            1, min(max_fits, max(MIN_CONCURRENT_SOLVES, fits_to_saturate))
        )
        self._cores, self._alone = math.ceil(cores / concurrency), concurrency == 1
        return concurrency

    def fingerprint(self) -> str:
        """Return a short identifier built from the row count and a content hash of the pairs."""
        digest = self.pairs.agg(
            expr("bit_xor(xxhash64(user_num_id, track_num_id, float(weight), repeats))")
        )
        return f"{self.pair_count}-{(digest.first()[0] or 0) % 2**64:016x}"

    def solver(
        self, side: str, rank: int, dtype: str = "float"
    ) -> BroadcastSolver | JoinSolver:
        """Return the solver for the vectors of ``side``. Both sides use the same solver type and blocking."""
        blocking = (
            None
            if self._broadcasts(rank)
            else self._blocking(max(rank, self._largest_rank), dtype)
        )
        with self._locks["solvers"]:
            if blocking not in self._solvers:
                self._solvers[blocking] = self._both_solvers(blocking)
            return self._solvers[blocking][side]

    def solves_per_job(self, rank: int, dtype: str = "float") -> int:
        """Return how many solves a fit can chain before it must materialize its vectors again."""
        if self._broadcasts(rank):
            return 1
        num_blocks = self._blocking(max(rank, self._largest_rank), dtype).blocks
        num_shuffled_vectors = min(
            self._heard_count, num_blocks * sum(self.sizes.values()) // 2
        )
        return solves_per_job(
            self.spark, num_blocks, num_shuffled_vectors, rank, dtype, self._cores
        )

    def _both_solvers(
        self, blocking: Blocking | None
    ) -> dict[str, BroadcastSolver | JoinSolver]:
        spark, scratch = self.spark, self._scratch
        if blocking is None:
            solvers = {
                side: BroadcastSolver(self._pairs_of(side), self.pair_count)
                for side in KINDS
            }
            run_concurrently(
                spark, lambda solver: solver.cache(scratch), solvers.values()
            )
        else:
            join_solvers = run_concurrently(
                spark,
                lambda side: JoinSolver(self._pairs_of(side), blocking, scratch),
                KINDS,
            )
            solvers = dict(zip(KINDS, join_solvers))
            run_concurrently(
                spark,
                lambda side: solvers[side].link(solvers[_OTHER_SIDE[side]], scratch),
                KINDS,
            )
        return solvers

    def _pairs_of(self, side: str) -> DataFrame:
        return self.pairs.withColumnsRenamed(
            {f"{side}_num_id": "id", f"{_OTHER_SIDE[side]}_num_id": "partner"}
        )

    def _broadcasts(self, rank: int) -> bool:
        """Return whether to broadcast. Only small sets qualify, as each iteration collects both sides to the driver."""
        is_small = self.pair_count <= SMALL_INPUT_ROWS.of(self.spark)
        return is_small and can_broadcast(self.spark, max(self.sizes.values()), rank)

    def _blocking(self, rank: int, dtype: str) -> Blocking:
        return Blocking.of(
            self.spark,
            self._fewest_blocks(rank, dtype),
            self.pair_count,
            self._cores,
            self._alone,
        )

    def _fewest_blocks(self, rank: int, dtype: str) -> int:
        max_bytes = _BLOCK_HEADROOM_FACTOR * VECTOR_BYTES.of(self.spark)

        def get_min_blocks(side: str) -> int:
            return fewest_blocks(
                self._pairs_of(side).filter(_POSITIVE_PAIR_FILTER),
                self._heard_count,
                rank,
                dtype,
                max_bytes,
            )

        with self._locks["blocks"]:
            if (rank, dtype) not in self._blocks:
                self._blocks[rank, dtype] = max(
                    run_concurrently(self.spark, get_min_blocks, KINDS)
                )
            return self._blocks[rank, dtype]


def _maybe_cache_pairs(
    encoded: Callable[[], DataFrame], cache_fn: CacheFn | None
) -> DataFrame:
    return (
        cache_fn("pairs", lambda: merge_pairs(encoded(), *_PAIR_COLUMNS))
        if cache_fn
        else encoded()
    )


def fit(
    training: TrainingSet,
    params: Hyperparameters,
    scratch: Scratch,
    users: DataFrame | None = None,
    after_iteration: Callable[[int, DataFrame], DataFrame] | None = None,
) -> FactorModel:
    """Fit single-precision vectors, solving for tracks and then users in each iteration.

    Initialization is random but seeded. Passing the ``users`` of an earlier result resumes that fit exactly
    where it stopped. ``after_iteration`` receives the iteration number and user vectors, and returns them
    or a materialized copy. The result has numeric ids only; ``attach_raw_ids`` adds the raw ids.
    """
    is_materialized = users is not None
    if users is None:
        random_vector = seeded_random_vector("user_id", params.rank, params.seed)
        users = training.dictionaries.users.select(
            col("user_num_id").alias("id"), random_vector.alias("features")
        )
    return _run_als_iterations(
        training,
        params,
        scratch,
        "track",
        users,
        "float",
        after_iteration,
        is_materialized,
    )


def refit(
    training: TrainingSet, tracks: DataFrame, params: Hyperparameters, scratch: Scratch
) -> FactorModel:
    """Warm-start from another model's ``(track_id, features)`` in double precision, solving for users first.

    Tracks missing from that model are initialized to zero, so no randomness is involved.
    """
    joined_df = training.dictionaries.tracks.join(
        tracks.select("track_id", "features"), "track_id", "left"
    )
    features = coalesce(col("features").cast("array<double>"), zeros(params.rank))
    initial_vectors = joined_df.select(
        col("track_num_id").alias("id"), features.alias("features")
    )
    return _run_als_iterations(
        training, params, scratch, "user", initial_vectors, "double"
    )


def attach_raw_ids(vectors: FactorModel, dictionaries: Dictionaries) -> FactorModel:
    """Join fitted vectors with their raw ids to produce a self-contained model."""
    tables = []
    for kind, factors_df, dictionary in zip(
        KINDS, (vectors.users, vectors.tracks), dictionaries
    ):
        id_mapping = dictionary.selectExpr(f"{kind}_num_id AS id", f"{kind}_id")
        tables.append(factors_df.select("id", "features").join(id_mapping, "id"))
    return FactorModel(*tables)


def _run_als_iterations(
    training: TrainingSet,
    params: Hyperparameters,
    scratch: Scratch,
    first_side: str,
    vectors: DataFrame,
    dtype: str,
    after_iteration: Callable[[int, DataFrame], DataFrame] | None = None,
    is_materialized: bool = False,
) -> FactorModel:
    """Run the ALS loop, starting each iteration with ``first_side``.

    Fixing a side materializes its vectors, which limits lineage to one job and lets the previous step be freed.
    A job of whole iterations is shortened by one solve if it then ends on the side with fewer vectors to store.
    """
    sides = (first_side, _OTHER_SIDE[first_side])
    final_factors = {}
    smaller_side = None if after_iteration else min(sides, key=training.sizes.get)
    with short_lived_shuffles(training.spark), Scratch(training.spark) as loop_scratch:
        solvers = [training.solver(side, params.rank, dtype) for side in sides]
        step_scratch, fixed_factors, max_solves = (
            Scratch(training.spark),
            None,
            training.solves_per_job(params.rank, dtype),
        )
        for iteration in range(1, params.iterations + 1):
            for side, solver in zip(sides, solvers):
                if fixed_factors is None:
                    prev_scratch, step_scratch = (
                        step_scratch,
                        loop_scratch.enter_context(Scratch(training.spark)),
                    )
                    in_place = is_materialized and isinstance(solver, JoinSolver)
                    fixed_factors = solver.fix(
                        vectors, params, None if in_place else step_scratch
                    )
                    solves_left = max_solves - 1 if side == smaller_side else max_solves
                    prev_scratch.close()
                needs_rows = iteration == params.iterations or (
                    after_iteration and side != first_side
                )
                if solves_left > 1 and not needs_rows:
                    fixed_factors, solves_left = (
                        solver.hand_on(fixed_factors, dtype),
                        solves_left - 1,
                    )
                    continue
                factors_df = lazy_df = (
                    solver.solve(fixed_factors, dtype) if needs_rows else None
                )
                if after_iteration and side != first_side:
                    factors_df = after_iteration(iteration, factors_df)
                if iteration == params.iterations:
                    factors_df = final_factors[side] = scratch.table(
                        factors_df.selectExpr("bigint(id) AS id", "features")
                    )
                is_materialized = factors_df is not lazy_df
                vectors, fixed_factors = (
                    factors_df
                    if is_materialized
                    else solver.advance(fixed_factors, dtype)
                ), None
    return FactorModel(final_factors["user"], final_factors["track"])
