"""Exact and approximate search, and ranking metrics on their results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.mllib.evaluation import RankingMetrics
from pyspark.sql.functions import lit

from playfactor.kernels.arrow import from_matrix
from playfactor.operators import metrics
from playfactor.operators.bootstrap import bootstrap_mean
from playfactor.operators.exact_search import Catalog
from playfactor.operators.geometry import augment_tracks
from playfactor.queries import search, streams
from playfactor.runtime.session import create_local_dataframe
from tests import brute_force
from tests.brute_force import check_and_compute_recall
from tests.comparison import assert_same_rows
from tests.odd_tables import write_folder, write_table


def test_search_matches_hand_computed_example(spark, scratch):
    schema = "id bigint, features array<float>"
    catalog = create_local_dataframe(
        spark, [(0, [3, 4]), (1, [1, 0]), (2, [0, 3]), (3, [3, 0])], schema
    )
    queries = create_local_dataframe(
        spark, [(0, [1, 0]), (1, [0, 0]), (2, [-1, 0])], schema
    )

    ranked_lists = Catalog(catalog, scratch).top(queries, 3).select("id", "entries.id")
    assert dict(ranked_lists.collect()) == {0: [0, 3, 1], 1: [0, 1, 2], 2: [2, 1, 0]}
    assert [
        row.augmented[2] for row in augment_tracks(catalog).collect()
    ] == pytest.approx([0, 24**0.5, 4, 4])


def test_ranking_metrics_match_mllib(medium, scratch):
    model = medium.model()
    held_out = medium.read("plays_test")
    truth = metrics.truth_pairs(held_out, model.dictionaries)
    ranked_lists = scratch.table(
        metrics.recommend_for_evaluation(model, truth, scratch)
    )
    pairs = ranked_lists.join(
        metrics.build_ground_truth_lists(held_out, model.dictionaries), "user_num_id"
    ).select("entries.id", "label")
    mllib_metrics = RankingMetrics(pairs.rdd.map(tuple))
    scores = metrics.compute_user_scores(truth, ranked_lists)

    assert metrics.summarize(scores).first().mean_ap == pytest.approx(
        mllib_metrics.meanAveragePrecision, rel=1e-12
    )
    expected_at_10 = (
        mllib_metrics.precisionAt(10),
        mllib_metrics.recallAt(10),
        mllib_metrics.ndcgAt(10),
        mllib_metrics.meanAveragePrecisionAt(10),
    )
    assert metrics.metrics_at_k(scores, [10]).first()[2:] == pytest.approx(
        expected_at_10, rel=1e-12
    )


@pytest.mark.parametrize("tables", ["odd", "medium", "large"])
def test_approximate_search_has_high_recall(spark, tables, request):
    dataset = request.getfixturevalue(tables)
    assert (
        check_and_compute_recall(
            search.approximate_top_tracks(spark, dataset.folder), dataset, "test"
        )
        > 0.95
    )


def test_distance_equals_cosine_distance_to_augmented_track(spark, odd):
    users = brute_force.read_vectors(odd, "user")
    augmented = {
        row.track_id: np.array(row.augmented)
        for row in augment_tracks(odd.read("track_factors")).collect()
    }
    for row in search.approximate_top_tracks(spark, odd.folder).collect():
        query = np.append(users[row.user_id], 0)
        track = augmented[row.track_id]
        cosine = (
            query @ track / np.linalg.norm(query) / np.linalg.norm(track)
            if query.any()
            else 0
        )
        assert row.distance == pytest.approx(1 - cosine)


def test_stored_index_contains_all_tracks_sorted_by_cell(spark, odd):
    postings = search.build_search_index(spark, odd.folder)
    assert_same_rows(
        postings.select("id", "features", "track_id"), odd.read("track_factors")
    )
    assert postings.toPandas().cell.is_monotonic_increasing


def test_fast_search_preserves_mean_average_precision(spark, medium):
    result = search.evaluate_fast_search(spark, medium.folder).first()
    vectors = (brute_force.read_vectors(medium, side) for side in ("user", "track"))
    scores = brute_force.average_precisions(
        brute_force.plays(medium, "test", None), *vectors
    )

    assert (result.users, result.exact_map) == pytest.approx(
        (len(scores), scores.mean())
    )
    assert result.recall > 0.95 and result.approx_map == pytest.approx(
        result.exact_map, rel=0.02
    )


def test_exported_ground_truth_matches_direct_evaluation_except_for_empty_lists(
    spark, medium
):
    exported = search.evaluate_from_exported_truth(spark, medium.folder).first()
    direct = search.evaluate_fast_search(spark, medium.folder).first()
    users, tracks = (
        brute_force.read_vectors(medium, side).keys() for side in ("user", "track")
    )
    pairs = {
        play[:2]
        for play in brute_force.plays(medium, "test", None)
        if play[0] in users and play[1] in tracks
    }

    assert exported.users == len(
        {row["user_id"] for row in brute_force.rows(medium, "plays_test")} & users
    )
    assert (exported.users - exported.empty_users, exported.truth_pairs) == (
        direct.users,
        len(pairs),
    )
    for metric in ("exact_map", "approx_map"):
        assert exported[metric] * exported.users == pytest.approx(
            direct[metric] * direct.users
        )
    assert exported.recall > 0.95


def test_fast_search_without_users_returns_null_metrics(spark, empty):
    assert search.evaluate_fast_search(spark, empty.folder).collect() == [
        (0, None, None, None)
    ]
    assert search.evaluate_from_exported_truth(spark, empty.folder).collect() == [
        (0, 0, 0, None, None, None)
    ]


def test_streaming_index_has_high_recall(spark, medium):
    assert (
        check_and_compute_recall(
            streams.stream_index_updates(spark, medium.folder), medium, "validation"
        )
        > 0.95
    )


def assert_is_bootstrap_interval(interval, values):
    means = np.random.default_rng(5).choice(values, (10_000, len(values))).mean(axis=1)
    assert interval[:2] == pytest.approx((len(values), values.mean()))
    assert interval[2:] == pytest.approx(
        np.percentile(means, [2.5, 97.5]), abs=0.25 * means.std()
    )


def test_multi_bucket_bootstrap_is_independent_of_partitioning(spark):
    values = np.random.default_rng(4).exponential(size=5_000)
    df = spark.createDataFrame(
        pa.table({"key": np.arange(len(values)), "value": values})
    )
    interval = bootstrap_mean(df, "key", "value")

    assert_is_bootstrap_interval(interval, values)
    assert bootstrap_mean(df.repartition(7), "key", "value") == pytest.approx(
        interval, rel=1e-12
    )
    assert bootstrap_mean(df.where(lit(False)), "key", "value") == (0, None, None, None)


def test_exact_search_handles_many_duplicate_vectors(spark, scratch, as_large_data):
    vectors = np.random.default_rng(6).normal(size=(300, 3))
    vectors[::3] = [4.0, 0.0, 0.0]
    df = spark.createDataFrame(
        pa.table({"id": np.arange(300), "features": from_matrix(vectors)})
    )
    ranked_lists = Catalog(df, scratch).top(df, 7)
    assert dict(ranked_lists.collect()) == brute_force.rankings(
        dict(enumerate(vectors)), dict(enumerate(vectors)), 7
    )
