"""Test the executor-side linear algebra kernels against plain NumPy, using random inputs with many ties."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playfactor.kernels.arrow import from_matrix, to_matrix
from playfactor.kernels.least_squares import FixedSide, Histories
from playfactor.kernels.merge import merge_sorted
from playfactor.kernels.shard import Shard
from playfactor.kernels.standing import tracks_ahead
from playfactor.kernels.top_k import top_tracks
from tests import brute_force

SEEDS = st.integers(0, 2**32)
HYPOTHESIS_SETTINGS = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def make_tied_vectors(rng, count, rank):
    """Generate vectors with widely varying norms, using duplicates, zeros and integer values to produce tied scores."""
    vectors = rng.normal(size=(count, rank)) * rng.lognormal(0, 1.5, (count, 1))
    if rng.random() < 0.5:
        vectors = np.trunc(vectors)
    vectors[rng.random(count) < 0.3] = vectors[0]
    vectors[rng.random(count) < 0.1] = 0
    return vectors


def make_catalog(rng, rank):
    count = int(rng.choice([1, 5, 60, 9_000]))
    ids = rng.permutation(count * 2)[:count] * 2**20
    vectors = make_tied_vectors(rng, count, rank)
    cells = rng.integers(0, rng.integers(1, 5), count)
    return (
        ids,
        vectors,
        cells,
        Shard(pa.table({"id": ids, "cell": cells, "features": from_matrix(vectors)})),
    )


@HYPOTHESIS_SETTINGS
@given(
    SEEDS,
    st.sampled_from([1, 7, 200]),
    st.sets(st.sampled_from(["floor", "cells", "banned"])),
)
def test_top_tracks_matches_full_sort(seed, k, active_filters):
    rng = np.random.default_rng(seed)
    rank = rng.integers(1, 9)
    ids, vectors, cells, shard = make_catalog(rng, rank)
    queries = make_tied_vectors(rng, 12, rank)
    scores = [sum(query[:, None] * vectors.T) for query in queries]
    filter_values = {
        "floor": [None if rng.random() < 0.3 else rng.choice(row) for row in scores],
        "cells": [
            list(range(4)) if not query.any() else rng.permutation(4)[:2].tolist()
            for query in queries
        ],
        "banned": [
            None if rng.random() < 0.3 else [-1, *ids[rng.random(len(ids)) < 0.6]]
            for _ in queries
        ],
    }
    filter_types = {
        "floor": pa.float64(),
        "cells": pa.list_(pa.int32()),
        "banned": pa.list_(pa.int64()),
    }
    filter_columns = {
        name: pa.array(filter_values[name], filter_types[name])
        for name in active_filters
    }
    requests = pa.record_batch(
        {"key": range(12), "features": from_matrix(queries), **filter_columns}
    )

    result = top_tracks(requests, shard, k, ["id"])

    for query_index, entries in enumerate(result["entries"].to_pylist()):
        allowed = np.ones(len(ids), bool)
        if (
            "floor" in active_filters
            and filter_values["floor"][query_index] is not None
        ):
            allowed &= scores[query_index] >= filter_values["floor"][query_index]
        if "cells" in active_filters:
            allowed &= np.isin(cells, filter_values["cells"][query_index])
        if "banned" in active_filters:
            allowed &= ~np.isin(ids, filter_values["banned"][query_index] or [])
        expected = sorted(zip(-scores[query_index][allowed], ids[allowed]))[:k]
        assert [(-entry["score"], entry["id"]) for entry in entries] == expected


@HYPOTHESIS_SETTINGS
@given(SEEDS)
def test_tracks_ahead_counts_ties_as_half(seed):
    rng = np.random.default_rng(seed)
    ids, vectors, _, shard = make_catalog(rng, 4)
    queries = np.repeat(make_tied_vectors(rng, 5, 4), 4, axis=0)
    targets = rng.integers(len(ids), size=len(queries))
    scores = np.array([sum(query[:, None] * vectors.T) for query in queries])
    target_scores = scores[np.arange(len(queries)), targets]
    is_in_shard = rng.random(len(queries)) < 0.7
    requests = {
        "features": from_matrix(queries),
        "track_num_id": np.where(is_in_shard, ids[targets], -1),
        "score": target_scores,
    }

    expected = (scores > target_scores[:, None]).sum(axis=1) + (
        (scores == target_scores[:, None]).sum(axis=1) - is_in_shard
    ) / 2
    assert (
        tracks_ahead(pa.record_batch(requests), shard)["ahead"].to_pylist()
        == expected.tolist()
    )


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_lists_are_merged_across_batches(batch_rows):
    rng = np.random.default_rng(8)
    ids = iter(rng.permutation(1_000).tolist())
    lengths = {"a": [2], "b": [0, 0], "c": [4] * 9, "d": [1, 0, 2]}
    partial_lists = [
        {
            "user": user,
            "vector": [1.0],
            "entries": [
                {"id": next(ids), "score": x // 0.3} for x in rng.random(length)
            ],
        }
        for user in lengths
        for length in lengths[user]
    ]
    merged = pa.Table.from_batches(
        merge_sorted(pa.Table.from_pylist(partial_lists).to_batches(batch_rows), 4)
    ).to_pylist()

    assert [(row["user"], row["vector"]) for row in merged] == [
        (user, [1.0]) for user in lengths
    ]
    for row in merged:
        user_entries = [
            entry
            for part in partial_lists
            if part["user"] == row["user"]
            for entry in part["entries"]
        ]
        assert (
            row["entries"]
            == sorted(user_entries, key=lambda entry: (-entry["score"], entry["id"]))[
                :4
            ]
        )


def history_column(histories):
    entry_type = pa.struct(
        {"partner": pa.int64(), "weight": pa.float64(), "repeats": pa.int64()}
    )
    return pa.array(histories, pa.list_(entry_type))


@HYPOTHESIS_SETTINGS
@given(
    SEEDS,
    st.sampled_from([1, 6, 40]),
    st.sampled_from([0.0, 0.1, 4.0]),
    st.sampled_from([0.0, 1.0, 30.0]),
)
def test_solutions_match_normal_equations(seed, rank, reg_param, alpha):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(80) * rng.choice([1, 2**34])
    vectors = rng.normal(size=(80, rank))
    histories = [
        [
            (partner_id, float(rng.integers(1, 50)), 1)
            for partner_id in rng.choice(ids, length, replace=False)
        ]
        for length in (0, 1, 2, 5, 17, 18, 39, 41, 80)
    ]
    fixed_side = FixedSide.whole(
        pa.table({"id": ids, "features": from_matrix(vectors)}), rank, reg_param, alpha
    )
    interactions = [
        (entity_id, *entry[:2])
        for entity_id, history in enumerate(histories)
        for entry in history
    ]
    expected = {0: np.zeros(rank)} | brute_force.solve(
        interactions, dict(zip(ids, vectors)), reg_param, alpha
    )

    direct_solutions = Histories(history_column(histories), fixed_side).solve()
    history_chunks = [
        history_column([history[start::3] for history in histories])
        for start in range(3)
    ]
    summed_equations = sum(
        Histories(chunk, fixed_side).equations() for chunk in history_chunks
    )

    brute_force.assert_same_vectors(dict(enumerate(direct_solutions)), expected, 1e-8)
    brute_force.assert_same_vectors(
        dict(enumerate(fixed_side.objective.solve_summed(summed_equations))),
        expected,
        1e-8,
    )


def test_unregularized_solve_handles_rank_deficient_system():
    vectors = np.random.default_rng(1).normal(size=(3, 8))
    fixed_side = FixedSide.whole(
        pa.table({"id": [0, 1, 2], "features": from_matrix(vectors)}), 8, 0.0, 1.0
    )
    solutions = Histories(
        history_column([[(0, 2.0, 1), (2, 1.0, 1)]]), fixed_side
    ).solve()
    assert vectors @ solutions[0] == pytest.approx([1, 0, 1], abs=1e-6)


def test_to_matrix_rejects_mismatched_dimensions():
    with pytest.raises(ValueError, match="one length"):
        to_matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]))
