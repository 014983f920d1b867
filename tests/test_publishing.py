"""Tests for published recommendation lists and the recurring update that produces them."""

import numpy as np
import pytest
from playfactor.queries import search
from tests import brute_force
from tests.comparison import run_sql


def check_and_compute_list_recall(recommendations, user_vectors, track_vectors):
    """Validate ``{user: [(track, score)]}`` and return its recall against the exact top-10 rankings."""
    exact_rankings = brute_force.rankings(user_vectors, track_vectors, 10)
    hits = []
    assert recommendations.keys() == user_vectors.keys()
    for user, entries in recommendations.items():
        scores = [score for _, score in entries]
        assert len(dict(entries)) == len(exact_rankings[user]) and scores == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(
            [user_vectors[user] @ track_vectors[track] for track, _ in entries],
            abs=1e-7,
        )
        hits += [score >= exact_rankings[user][-1][1] - 1e-9 for score in scores]
    return np.mean(hits)


@pytest.mark.parametrize("tables", ["odd", "small", "medium"])
def test_published_lists_have_high_recall(spark, tables, request):
    dataset = request.getfixturevalue(tables)
    recommendations = dict(
        search.publish_all_user_lists(spark, dataset.folder).collect()
    )
    assert (
        check_and_compute_list_recall(
            recommendations,
            *(
                brute_force.read_vectors(dataset, entity_type)
                for entity_type in ("user", "track")
            )
        )
        > 0.97
    )
