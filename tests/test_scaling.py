"""Disk usage, data collected to the driver, and task memory on the large-data code paths."""

import threading
from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from playfactor.kernels import parcels
from playfactor.kernels.arrow import from_matrix, from_ragged
from playfactor.kernels.least_squares import FixedSide, Histories, Objective
from playfactor.kernels.parcels import get_block_ids
from playfactor.kernels.shard import Shard
from playfactor.kernels.standing import tracks_ahead
from playfactor.model import Hyperparameters
from playfactor.operators import als, encoding, metrics, shards
from playfactor.operators.als import TrainingSet
from playfactor.operators.exact_search import Catalog
from playfactor.operators.fold_in import fold_in
from playfactor.operators.least_squares import (
    Blocking,
    BroadcastSolver,
    JoinSolver,
    solves_per_job,
)
from playfactor.queries import search
from playfactor.runtime.limits import HOT_KEY_ROWS, SMALL_INPUT_ROWS, VECTOR_BYTES
from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import (
    create_local_dataframe,
    short_lived_shuffles,
    temporary_settings,
)
from tests import brute_force


def shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def make_spiral_vectors(spark, count):
    """Create 2D vectors along a spiral, each with a slightly smaller norm than the previous one."""
    return spark.range(count).selectExpr(
        "id", "array(sin(id) * pow(0.9998, id), cos(id) * pow(0.9998, id)) features"
    )


@pytest.fixture
def merged_entries(monkeypatch):
    """Record the number of list entries shuffled by each `merge_lists` call."""
    counts, original_merge = [], shards.merge_lists

    def merge_spy(partial_lists, k):
        counts.append(partial_lists.selectExpr("nvl(sum(size(entries)), 0)").first()[0])
        return original_merge(partial_lists, k)

    monkeypatch.setattr(shards, "merge_lists", merge_spy)
    return counts


def test_fit_cleans_up_shuffle_files_each_iteration(spark, odd, scratch, as_large_data):
    training = TrainingSet.from_plays(odd.read("plays_train"), scratch)
    files = []

    def record_shuffle_files(_, vectors):
        files.append(shuffle_files(spark))
        return vectors

    als.fit(
        training,
        Hyperparameters(rank=2, iterations=3),
        scratch,
        after_iteration=record_shuffle_files,
    )
    assert not (files[1] - files[0]) & files[2]


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(short_lived_shuffles(spark))
        second.enter_context(short_lived_shuffles(spark))
        first.close()
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


def test_kernel_and_sql_assign_same_block_ids(spark):
    ids = [0, 1, -5, 2**31, 2**63 - 1, -(2**63)]
    df = create_local_dataframe(spark, zip(ids), "id bigint")
    block_by_id = dict(df.select("id", Blocking(7, 7).home(df, "id")).collect())
    assert [block_by_id[vector_id] for vector_id in ids] == get_block_ids(
        np.array(ids), 7
    ).tolist()


def test_large_fit_does_not_collect_vectors_even_if_broadcastable(
    spark, odd, scratch, monkeypatch
):
    monkeypatch.setattr(
        BroadcastSolver, "fix", lambda *_: pytest.fail("a whole side was collected")
    )
    with temporary_settings(spark, {SMALL_INPUT_ROWS.name: 10}):
        training = TrainingSet.from_plays(odd.read("plays_train"), scratch)
        assert (
            als.fit(
                training, Hyperparameters(rank=2, iterations=1), scratch
            ).users.count()
            == training.sizes["user"]
        )


def test_join_solver_does_not_materialize_vectors_at_every_step(
    spark, odd, scratch, monkeypatch
):
    def fit_user_vectors():
        training = TrainingSet.from_plays(odd.read("plays_train"), scratch)
        users = als.fit(training, Hyperparameters(3, iterations=3), scratch).users
        return {user_id: np.array(vector) for user_id, vector in users.collect()}

    expected = fit_user_vectors()
    fix_calls = []
    original_fix = JoinSolver.fix
    monkeypatch.setattr(
        JoinSolver,
        "fix",
        staticmethod(lambda *args: fix_calls.append(args) or original_fix(*args)),
    )
    with temporary_settings(spark, {SMALL_INPUT_ROWS.name: 10, HOT_KEY_ROWS.name: 20}):
        brute_force.assert_same_vectors(fit_user_vectors(), expected, 1e-4)
    assert len(fix_calls) == 2


def test_solves_per_job_decreases_with_shuffle_size_and_block_count(spark):
    cases = [(8, 10**5), (8, 10**7), (8, 10**9), (10**5, 10**9)]
    assert [
        solves_per_job(spark, blocks, shuffle_size, 20, "float", 8)
        for blocks, shuffle_size in cases
    ] == [10, 4, 2, 1]


@pytest.mark.parametrize("heavy_owners", [0, 3, 40])
def test_long_histories_use_direct_solve_only_on_slow_convergence(
    monkeypatch, heavy_owners
):
    rng = np.random.default_rng(1)
    direct_solve_counts = []
    original_solve = np.linalg.solve
    vectors = rng.normal(size=(20_000, 40))
    side = FixedSide(
        np.arange(len(vectors)), vectors, Objective(vectors.T @ vectors, 0.1, 1.0)
    )
    side.vectors = side.vectors.astype(np.float32)
    partner_ids = rng.permutation(len(vectors))[:2_400].reshape(40, 60)
    weights = np.ones((40, 60))
    weights[:heavy_owners] = np.geomspace(1, 1e6, 60)
    expected = {}
    for entity_id, (factors, counts) in enumerate(
        zip(side.vectors[partner_ids].astype(float), weights)
    ):
        normal_matrix = (
            np.diag(side.objective.spectrum + 0.1 * 60) + factors.T * counts @ factors
        )
        expected[entity_id] = side.objective.axes @ original_solve(
            normal_matrix, (1 + counts) @ factors
        )

    fields = {
        "partner": partner_ids.ravel(),
        "weight": weights.ravel(),
        "repeats": np.ones(2_400, int),
    }
    histories = Histories(
        from_ragged(np.full(40, 60), pa.record_batch(fields).to_struct_array()), side
    )
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda *args: direct_solve_counts.append(len(args[0])) or original_solve(*args),
    )
    brute_force.assert_same_vectors(dict(enumerate(histories.solve())), expected)
    assert sum(direct_solve_counts) == heavy_owners


def test_join_solver_continues_from_checkpoint_without_copying_it(
    spark, odd, scratch, monkeypatch
):
    written_columns, materialize = [], Scratch.table
    with temporary_settings(spark, {SMALL_INPUT_ROWS.name: 10}):
        training = TrainingSet.from_plays(odd.read("plays_train"), scratch)
        monkeypatch.setattr(
            Scratch,
            "table",
            lambda *args: written_columns.append(args[1].columns) or materialize(*args),
        )
        als.fit(
            training,
            Hyperparameters(2, iterations=2),
            scratch,
            after_iteration=lambda _, users: materialize(scratch, users),
        )
    initial_and_final_writes = 3
    assert written_columns.count(["id", "features"]) == initial_and_final_writes


def test_fold_in_task_keeps_both_vector_copies_within_memory_limit(
    spark, scratch, monkeypatch
):
    tracks = spark.range(2_000).selectExpr(
        "id", "string(id) track_id", "array_repeat(sin(id), 20) features"
    )
    plays = tracks.selectExpr("track_id AS user_id", "track_id", "1L AS count")
    blockings = []
    make_blocking = Blocking.of
    max_bytes = 50_000
    monkeypatch.setattr(
        Blocking,
        "of",
        lambda *args: blockings.append(make_blocking(*args)) or blockings[-1],
    )
    with temporary_settings(spark, {VECTOR_BYTES.name: max_bytes}):
        assert fold_in(plays, "user_id", tracks, scratch).count() == 2_000
    assert 2 * (2_000 * 20 * 8) / blockings[0].blocks <= max_bytes


def test_large_trials_run_concurrently_even_if_one_side_fills_broadcast_budget(
    spark, odd, scratch
):
    training = TrainingSet.from_plays(odd.read("plays_train"), scratch, largest_rank=99)
    larger_side_bytes = 800 * max(training.sizes.values())
    with temporary_settings(
        spark, {SMALL_INPUT_ROWS.name: 10, VECTOR_BYTES.name: larger_side_bytes}
    ):
        assert [training.fits_at_once(parallelism) for parallelism in (0, 1, 8)] == [
            1,
            1,
            8,
        ]


def test_exact_search_shuffles_only_entries_outside_catalog_head(
    spark, scratch, merged_entries
):
    tracks = make_spiral_vectors(spark, 400)
    queries = make_spiral_vectors(spark, 20)
    expected = sorted(Catalog(tracks, scratch).top(queries, 50).collect())
    with temporary_settings(spark, {VECTOR_BYTES.name: 20_000}):
        assert sorted(Catalog(tracks, scratch).top(queries, 50).collect()) == expected
    assert 0 < sum(merged_entries) < 20 * 50 / 2


@pytest.mark.parametrize("targets, sorts", [(5, 0), (40, 3)])
@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_ranking_is_exact_and_skips_catalog_sort_for_few_targets(
    monkeypatch, scale, targets, sorts
):
    rng = np.random.default_rng(1)
    sorted_sizes = []
    original_sort = np.sort
    vectors = rng.normal(size=(50_000, 3)) * rng.lognormal(0, 2, (50_000, 1)) * scale
    vectors = np.vstack(
        [vectors, vectors * (1 + 1e-10), vectors * (1 - 1e-10), vectors[:10_000]]
    )
    shard = Shard(
        pa.table({"id": np.arange(len(vectors)), "features": from_matrix(vectors)})
    )
    queries = np.repeat(
        np.vstack([rng.normal(size=(3, 3)) * scale, np.zeros(3)]), targets, axis=0
    )
    target_ids = rng.integers(len(vectors), size=len(queries))
    target_scores = []
    expected = []
    for query, target_id in zip(queries, target_ids):
        scores = sum(query[:, None] * vectors.T)
        target_scores.append(scores[target_id])
        expected.append(
            (scores > target_scores[-1]).sum()
            + ((scores == target_scores[-1]).sum() - 1) / 2
        )

    monkeypatch.setattr(
        np,
        "sort",
        lambda values: sorted_sizes.append(len(values)) or original_sort(values),
    )
    requests = pa.record_batch(
        {
            "features": from_matrix(queries),
            "track_num_id": target_ids,
            "score": target_scores,
        }
    )
    assert tracks_ahead(requests, shard)["ahead"].to_pylist() == expected
    assert len(sorted_sizes) == sorts


def test_condensed_and_full_lists_give_same_metrics_for_any_ground_truth_size(
    spark, scratch
):
    tracks = make_spiral_vectors(spark, 60)
    queries = make_spiral_vectors(spark, 4).withColumnRenamed("id", "user_num_id")
    pairs = [
        *((0, track) for track in range(50)),
        (1, 1),
        (1, 4),
        (1, 7),
        (2, None),
        (9, 1),
    ]
    truth = create_local_dataframe(spark, pairs, "user_num_id bigint, track_num_id int")
    catalog = Catalog(tracks, scratch)
    half_catalog = Catalog(tracks.filter("id % 2 = 1"), scratch)
    exact = catalog.top(queries, 10)
    approx = half_catalog.top(queries, 10)

    eval_queries = metrics.with_relevant_tracks(queries, truth, 10)
    condensed_exact = scratch.table(
        metrics.condense_lists(catalog.top(eval_queries, 10))
    )
    condensed_approx = scratch.table(
        metrics.condense_lists(
            half_catalog.top(
                metrics.with_score_thresholds(eval_queries, condensed_exact), 10
            )
        )
    )
    for full, condensed in ((exact, condensed_exact), (approx, condensed_approx)):
        assert set(metrics.with_truth_positions(truth, condensed).collect()) == set(
            metrics.with_truth_positions(truth, full).collect()
        )
    recall = metrics.compute_list_recall(approx, exact).first().recall
    assert (
        0
        < metrics.compute_list_recall(condensed_approx, condensed_exact).first().recall
        == recall
        < 1
    )


def test_requests_with_many_cells_are_processed_in_bounded_batches():
    requests = pa.record_batch(
        {
            "id": np.arange(3_000),
            "cells": from_matrix(np.zeros((3_000, 2_000), np.int32)),
        }
    )
    batches = list(
        shards.Kernel(lambda batch, _: batch, None).answers([requests], None)
    )
    assert max(map(len, batches)) == 1_000
    assert pa.concat_batches(batches) == requests


def test_wide_requests_are_distributed_across_more_shard_replicas(spark):
    tracks = make_spiral_vectors(spark, 5).selectExpr("*", "0 AS shard")
    requests = spark.range(200).selectExpr(
        "id", "0 AS shard", "sequence(1, 500) AS cells"
    )
    kernel = shards.Kernel(
        lambda batch, _: pa.record_batch({"id": [len(batch)]}),
        tracks.select("id").schema,
    )
    with temporary_settings(spark, {VECTOR_BYTES.name: 50_000}):
        batch_sizes = [
            size
            for (size,) in shards.query_shards(tracks, requests, kernel, "id").collect()
        ]
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 50


def test_top_k_kernel_limits_batch_size_for_large_k(spark, monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(
        shards,
        "top_tracks",
        lambda requests, *_: batch_sizes.append(len(requests)) or requests,
    )
    kernel = shards.top_k_kernel(
        make_spiral_vectors(spark, 1), make_spiral_vectors(spark, 1), 500, ["id"]
    )
    assert len(kernel.answer(pa.record_batch({"id": np.arange(2_000)}), None)) == 2_000
    assert batch_sizes == [500] * 4


@pytest.mark.parametrize("element", [np.float32, np.float64])
def test_serialized_vectors_and_ids_are_smaller_than_raw_vectors(element):
    ids = np.arange(0, 15_000, 3)
    vectors = np.random.default_rng(1).normal(0, 0.1, (5_000, 20)).astype(element)
    requests = parcels.pack(
        0, pa.record_batch({"home": np.zeros(len(ids), np.int32), "partner": ids})
    )
    factors = pa.table({"id": ids, "features": from_matrix(vectors)})
    response = parcels.serve_requests(
        pa.Table.from_batches([requests]), factors, Objective(np.eye(20), 0.1, 1.0)
    )
    assert response["parcel"].nbytes < 0.92 * vectors.nbytes


@pytest.mark.parametrize("element", [np.float32, np.float64])
def test_vector_and_id_serialization_is_lossless(element):
    ids = np.array([-(2**63), -5, 0, 2**31, 2**63 - 1])
    vectors = np.frombuffer(np.random.default_rng(1).bytes(5 * 4_096), element).reshape(
        5, -1
    )
    (payload,) = parcels.unpack(parcels._pack_vectors(0, ids, vectors)["parcel"])
    assert (
        parcels._unpack_vectors(payload, vectors.shape[1]).tobytes()
        == vectors.tobytes()
    )
    assert parcels._unpack_delta_ids(payload).to_pylist() == ids.tolist()


@pytest.mark.parametrize("trials, blocks", [(1, 8), (2, 5)])
def test_concurrent_trials_do_not_round_block_count_up_to_multiple_of_cores(
    spark, odd, scratch, monkeypatch, trials, blocks
):
    monkeypatch.setattr(als, "fewest_blocks", lambda *_: 5)
    training = TrainingSet.from_plays(odd.read("plays_train"), scratch)
    with temporary_settings(spark, {SMALL_INPUT_ROWS.name: 10}):
        training.fits_at_once(trials)
        assert training._blocking(2, "float").blocks == blocks


def test_join_solver_warm_start_does_not_copy_initial_vectors(
    spark, odd, scratch, monkeypatch
):
    written_columns, materialize = [], Scratch.table
    with temporary_settings(spark, {SMALL_INPUT_ROWS.name: 10}):
        training = TrainingSet.from_plays(odd.read("plays_train"), scratch)
        users = als.fit(training, Hyperparameters(2, iterations=1), scratch).users
        monkeypatch.setattr(
            Scratch,
            "table",
            lambda *args: written_columns.append(args[1].columns) or materialize(*args),
        )
        als.fit(training, Hyperparameters(2, iterations=1), scratch, users)
    assert written_columns == [["id", "features"]] * 2


def test_join_solver_builds_histories_without_object_hash_aggregate(
    spark, scratch, monkeypatch, capsys
):
    rows = [
        ("b", 7, 2.0, 1),
        ("a", 9, 0.0, 0),
        ("b", 3, 5.0, 2),
        ("b", 5, 0.0, 0),
        ("c", 7, 1.0, 1),
    ]
    pairs = create_local_dataframe(
        spark, rows, "id string, partner int, weight double, repeats bigint"
    )
    materialize = Scratch.table
    monkeypatch.setattr(
        Scratch, "table", lambda *args: args[1].explain() or materialize(*args)
    )
    stored = JoinSolver(pairs, Blocking(2, 2), scratch)._stored_histories.toArrow()
    records = [
        record
        for payload in parcels.unpack(stored["parcel"])
        for record in payload.to_pylist()
    ]
    histories = sorted(
        (record["id"], [tuple(entry.values()) for entry in record["history"]])
        for record in records
    )
    assert histories == [
        ("a", []),
        ("b", [(3, 5.0, 2), (7, 2.0, 1)]),
        ("c", [(7, 1.0, 1)]),
    ]
    assert "ObjectHashAggregate" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["recommend_unheard_tracks", "exact_top_tracks", "recommend_with_fallback"]
)
def test_sharded_catalog_returns_lists_without_materializing_them(
    spark, odd, monkeypatch, name
):
    query = getattr(search, name)
    written_columns = []
    materialize = Scratch._stored
    expected = sorted(query(spark, odd.folder).collect())
    monkeypatch.setattr(
        Scratch,
        "_stored",
        lambda *args: written_columns.extend(args[1].columns) or materialize(*args),
    )
    with temporary_settings(spark, {VECTOR_BYTES.name: 3_000}):
        ranked_lists = query(spark, odd.folder)
    assert sorted(ranked_lists.collect()) == expected
    assert "floor" in written_columns and not {"pos", "entries"} & set(written_columns)


@pytest.mark.parametrize("per_job, stores", [(1, 4), (2, 2)])
def test_vectors_materialized_between_jobs_are_routed_without_extra_shuffle(
    spark, odd, scratch, monkeypatch, per_job, stores
):
    def fit_user_vectors():
        training = TrainingSet.from_plays(odd.read("plays_train"), scratch)
        users = als.fit(training, Hyperparameters(3, iterations=3), scratch).users
        return {user_id: np.array(vector) for user_id, vector in users.collect()}

    def route_spy(solver, side):
        routed = original_route(solver, side)
        if routed is not side and "parcel" in side.vectors.columns:
            plans.append(routed.parcels._jdf.queryExecution().executedPlan().toString())
        return routed

    expected = fit_user_vectors()
    plans = []
    original_route = JoinSolver._delivered
    monkeypatch.setattr(als, "solves_per_job", lambda *_: per_job)
    monkeypatch.setattr(JoinSolver, "_delivered", route_spy)
    with temporary_settings(spark, {SMALL_INPUT_ROWS.name: 10, HOT_KEY_ROWS.name: 20}):
        brute_force.assert_same_vectors(fit_user_vectors(), expected, 1e-4)
    assert ["Exchange" in plan for plan in plans] == [False] * stores


def test_only_smaller_side_is_materialized_between_jobs_without_duplicates(
    spark, scratch, monkeypatch
):
    def fix_spy(vectors, *args):
        fixed_side = original_fix(vectors, *args)
        if "parcel" in vectors.columns:
            payloads = parcels.unpack(fixed_side.vectors.toArrow()["parcel"])
            stored_ids.append(
                sorted(
                    vector_id
                    for payload in payloads
                    for vector_id in parcels._unpack_delta_ids(payload).to_pylist()
                )
            )
        return fixed_side

    plays = spark.range(200).selectExpr(
        "id % 50 AS user_num_id", "id % 7 AS track_num_id", "1 AS count"
    )
    stored_ids, original_fix = [], JoinSolver.fix
    monkeypatch.setattr(als, "solves_per_job", lambda *_: 2)
    monkeypatch.setattr(JoinSolver, "fix", staticmethod(fix_spy))
    with temporary_settings(spark, {SMALL_INPUT_ROWS.name: 10}):
        als.fit(
            TrainingSet.from_encoded(plays, scratch),
            Hyperparameters(2, iterations=3),
            scratch,
        )
    assert stored_ids == [list(range(7))] * 2


def test_each_block_receives_only_requested_vectors_from_multiple_stored_payloads():
    rng = np.random.default_rng(1)
    ids = np.arange(-2_000, 2_000) * 2**40
    vectors = rng.normal(size=(4_000, 50))
    rows_by_block = {
        block_id: np.flatnonzero(rng.random(4_000) < fraction)
        for block_id, fraction in ((0, 0.9), (3, 0.01), (2**30, 0.3))
    }
    requests = [
        pa.record_batch(
            {"home": np.full(len(rows), block_id, np.int32), "partner": ids[rows]}
        )
        for block_id, rows in rows_by_block.items()
    ]
    side = parcels._BlockSide(
        [pa.array(ids)], [vectors], Objective(np.eye(50), 0.1, 1.0), np.float64
    )
    stored = list(parcels._pack_routed_vectors(1, requests, side))
    routed = pa.Table.from_batches(parcels.forward(stored))
    assert len(stored) > 1 and set(routed["block"].to_pylist()) == set(rows_by_block)
    for block_id, rows in rows_by_block.items():
        payloads = list(
            parcels.unpack(
                routed.filter(routed["block"].to_numpy() == block_id)["parcel"]
            )
        )
        assert np.array_equal(
            pa.concat_arrays(map(parcels._unpack_delta_ids, payloads)), ids[rows]
        )
        assert np.array_equal(
            np.vstack([parcels._unpack_vectors(payload, 50) for payload in payloads]),
            vectors[rows],
        )


@pytest.mark.parametrize("trials, blocks", [(1, 4), (2, 2), (4, 1)])
def test_concurrent_trials_use_one_block_per_core_in_total(
    spark, odd, scratch, trials, blocks
):
    training = TrainingSet.from_plays(odd.read("plays_train"), scratch)
    with temporary_settings(spark, {SMALL_INPUT_ROWS.name: 10}):
        assert training.fits_at_once(trials) == trials
        assert training._blocking(2, "float").blocks == blocks


def test_encoding_large_training_set_avoids_shuffling_raw_ids_per_play(
    spark, scratch, as_large_data
):
    id_exprs = (
        "sha2(string(id % 1999), 512) AS user_id",
        "sha2(string(id % 2003), 384) AS track_id",
    )
    plays = scratch.table(
        spark.range(0, 40_000, 1, 1).selectExpr(*id_exprs, "1L AS count")
    )
    files_before = shuffle_files(spark)
    with temporary_settings(spark, {HOT_KEY_ROWS.name: 1_000}):
        assert TrainingSet.from_plays(plays, scratch).pair_count == 40_000
    assert (
        sum(path.stat().st_size for path in shuffle_files(spark) - files_before)
        < 40_000 * 128
    )


@pytest.mark.parametrize("hashes", [2**62, 3])
def test_encoding_is_exact_with_and_without_hash_collisions(
    odd, scratch, as_large_data, monkeypatch, hashes
):
    plays = odd.read("plays_train").dropna()
    original_short_key = encoding._short_key
    dictionaries = encoding.fit_dictionaries(plays, scratch)
    monkeypatch.setattr(
        encoding, "_short_key", lambda label: original_short_key(label) % hashes
    )
    encoded = sorted(encoding.encode_known(plays, dictionaries).collect())
    assert len(encoded) == plays.count() and encoded == sorted(
        encoding.encode(plays, dictionaries).collect()
    )
