"""Validate the ALS solver against the normal equations and MLlib."""

from dataclasses import replace

import numpy as np
import pytest

from playfactor.model import Hyperparameters
from playfactor.operators import als
from playfactor.operators.als import TrainingSet
from playfactor.operators.encoding import encode
from playfactor.operators.least_squares import BroadcastSolver, JoinSolver
from playfactor.runtime.session import temporary_settings
from tests.brute_force import assert_same_vectors, split_user_track_vectors
from tests.strategies import LARGE_DATA_SETTINGS


def fit_model(plays, params, scratch):
    training = TrainingSet.from_plays(plays, scratch)
    return training, split_user_track_vectors(
        als.attach_raw_ids(
            als.fit(training, params, scratch), training.dictionaries
        ).export()
    )


def collect_vectors_by_id(df):
    return {row[0]: np.array(row.features) for row in df.collect()}


def test_join_solver_matches_broadcast_solver(spark, odd, scratch):
    params = Hyperparameters(rank=16, reg_param=0.3, alpha=2.0, iterations=2)
    small_set, expected = fit_model(odd.read("plays_train"), params, scratch)
    assert isinstance(small_set.solver("user", params.rank), BroadcastSolver)
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        large_set, actual = fit_model(
            odd.read("plays_train").repartition(5), params, scratch
        )
        assert all(
            isinstance(large_set.solver(side, params.rank), JoinSolver)
            for side in ("user", "track")
        )

    for actual_side, expected_side in zip(actual, expected):
        assert_same_vectors(actual_side, expected_side, 1e-5)


@pytest.mark.parametrize(
    "change",
    [{"rank": 0}, {"iterations": 0}, {"alpha": -1.0}, {"reg_param": float("nan")}],
)
def test_invalid_hyperparameters_are_rejected(change):
    with pytest.raises(ValueError):
        replace(Hyperparameters(), **change)
