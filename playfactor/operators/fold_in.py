"""Fold-in: solve for user or track vectors with the model's other factors held fixed, without retraining."""

import math

from pyspark.sql import DataFrame

from playfactor.model import FactorModel, Hyperparameters
from playfactor.operators.least_squares import (
    Blocking,
    BroadcastSolver,
    JoinSolver,
    can_broadcast,
    fewest_blocks,
    merge_pairs,
)
from playfactor.operators.moments import vector_shape
from playfactor.operators.plays import count_listens, heard
from playfactor.operators.skew import skew_safe_join
from playfactor.runtime.limits import VECTOR_BYTES
from playfactor.runtime.scratch import Scratch

# A task holds its block twice, as shuffled chunks and as a matrix. A single solve can afford the
# extra shuffle traffic of smaller blocks.
_BLOCK_COPIES = 2


class FoldIn:
    """A fold-in solver that prepares the fixed factors once and reuses them across batches.

    ``id_col`` is the side to solve for, ``user_id`` or ``track_id``, and ``fixed_factors`` is the model's
    stored factor table for the other side.
    """

    def __init__(
        self,
        id_col: str,
        fixed_factors: DataFrame,
        scratch: Scratch,
        reg_param: float = 0.1,
        alpha: float = 1.0,
    ):
        fixed_id_col = "track_id" if id_col == "user_id" else "user_id"
        self._owner = id_col
        self._numbers = {
            fixed_id_col: fixed_factors.selectExpr(fixed_id_col, "id AS partner")
        }
        num_vectors, rank = vector_shape(fixed_factors)
        hyperparams = Hyperparameters(max(rank, 1), reg_param, alpha)
        self._broadcasts = can_broadcast(scratch.spark, num_vectors, rank)
        if self._broadcasts:
            self._fixed = BroadcastSolver.fix(fixed_factors, hyperparams, scratch)
        else:
            self._fixed = JoinSolver.fix(fixed_factors, hyperparams)

    def solve(self, plays: DataFrame, scratch: Scratch) -> DataFrame:
        """Solve one batch and return ``(<id_col>, positive_rows, features)`` in double precision.

        Only rows with a positive count and a match in the fixed factors are used. Ids with no such rows get no vector.
        """
        matched_plays = skew_safe_join(heard(plays), self._numbers)
        pairs = merge_pairs(
            matched_plays.withColumnRenamed(self._owner, "id"), "id", "partner"
        )
        if self._broadcasts:
            solver = BroadcastSolver(pairs)
        else:
            spark, pairs = scratch.spark, scratch.table(pairs)
            num_pairs = pairs.count()
            max_block_bytes = math.ceil(VECTOR_BYTES.of(spark) / _BLOCK_COPIES)
            min_blocks = fewest_blocks(
                pairs, num_pairs, self._fixed.objective.rank, "double", max_block_bytes
            )
            blocking = Blocking.of(
                spark, min_blocks, num_pairs, spark.sparkContext.defaultParallelism
            )
            solver = JoinSolver(pairs, blocking, scratch)
        return solver.solve(self._fixed, "double").withColumnRenamed("id", self._owner)


def fold_in(
    plays: DataFrame,
    id_col: str,
    fixed_factors: DataFrame,
    scratch: Scratch,
    reg_param: float = 0.1,
    alpha: float = 1.0,
) -> DataFrame:
    """Run ``FoldIn.solve`` on a single batch."""
    return FoldIn(id_col, fixed_factors, scratch, reg_param, alpha).solve(
        plays, scratch
    )


def fold_in_users(
    model: FactorModel, plays: DataFrame, scratch: Scratch, **hyperparams: float
) -> DataFrame:
    """Compute ``(user_id, used_rows, is_new, features)`` for every user who played a track in the model."""
    user_factors = fold_in(plays, "user_id", model.tracks, scratch, **hyperparams)
    return user_factors.join(model.dictionaries.users, "user_id", "left").selectExpr(
        "user_id",
        "positive_rows AS used_rows",
        "user_num_id IS NULL AS is_new",
        "features",
    )


def fold_in_new_tracks(
    model: FactorModel, listens: DataFrame, scratch: Scratch, **hyperparams: float
) -> DataFrame:
    """Compute ``(track_id, listeners, features)`` for tracks not in the model that its users have played."""
    new_track_listens = skew_safe_join(
        listens, {"track_id": model.tracks.select("track_id")}, "left_anti"
    )
    track_factors = fold_in(
        count_listens(new_track_listens),
        "track_id",
        model.users,
        scratch,
        **hyperparams
    )
    return track_factors.withColumnRenamed("positive_rows", "listeners")
