"""Hyperparameter search, the end-to-end study, and experiments."""

import logging
import math

import pytest
from playfactor.operators import als
from playfactor.plans import study
from playfactor.runtime.limits import VECTOR_BYTES
from playfactor.sources.models import load_model
from playfactor.sources.schemas import PLAYS
from tests import brute_force
from tests.odd_tables import write_table


def assert_best_trial_flagged(trials, metric="mean_ap"):
    assert [trial for trial in trials if trial.is_best] == [
        max(trials, key=lambda trial: trial[metric])
    ]


def test_study_evaluates_only_best_trial_on_test_set_and_resumes_without_refitting(
    spark, small, tmp_path, monkeypatch
):
    def run():
        return study.run_study(
            spark, *small.split_paths(), str(tmp_path), [6], [0.01, 1], iterations=3
        ).collect()

    trials = run()
    saved_vectors = brute_force.split_user_track_vectors(
        load_model(spark, str(tmp_path / "model")).export()
    )
    test_map = brute_force.average_precisions(
        brute_force.plays(small, "test", None), *saved_vectors
    ).mean()
    assert_best_trial_flagged(trials)
    assert [trial.test_map for trial in trials] == [
        pytest.approx(test_map) if t.is_best else None for t in trials
    ]

    monkeypatch.setattr(als, "fit", None)
    (tmp_path / "test_score" / "_SUCCESS").unlink()
    assert run() == trials
