"""Term-at-a-time search matches brute-force scoring of all pairs."""

import math
import random

import pytest
from pyspark.errors import PythonException

from playfactor.llm.top_k import plan_grid, quantize, top_k
from playfactor.runtime.session import create_local_dataframe

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf, 1.0]),
    (None, [1.0]),
]


def vectors(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    return quantize(
        df.selectExpr("*", "'extra' AS score", "'extra' AS terms", "NULL AS steps")
    )


def brute_force_top_k(rows, query_ids, k):
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in (row for row in quantized if row[0] in query_ids):
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in quantized
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("k, shard_postings", [(7, 1 << 20), (7, 100), (500, 300)])
def test_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, k, shard_postings
):
    rng = random.Random(5)
    rows = [
        (n, [rng.choice([0, 0, 0, 1 / 64, -0.01, 0.5]) for _ in range(8)])
        for n in range(100)
    ]
    rows += [(n, [0.25] * 8) for n in range(100, 150)] + [(151, [0.5] * 8)] * 2
    rows += [(-20, []), (160, [0.0] * 8), (170, [1e6, -1e6]), (180, [0.1] * 3_000)]
    vectors_df = vectors(spark, rows + INVALID_VECTORS)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k,
        shard_postings=shard_postings,
        block_postings=1_000,
    )
    assert sorted(result_df.collect()) == sorted(
        brute_force_top_k(rows, range(-20, 200, 10), k)
    )


@pytest.mark.parametrize(
    "asked, offered, tasks, grid",
    [
        (1, 1, 1_000, (1, 1)),
        (2**16, 2**20, 12, (1, 12)),
        (2**20, 2**20, 64, (8, 8)),
        (2**20, 2**14, 8, (8, 1)),
        (5 * 2**20, 100 * 2**20, 64, (5, 100)),
    ],
)
def test_plan_grid_uses_available_tasks_without_overpartitioning(
    asked, offered, tasks, grid
):
    assert plan_grid(asked, offered, 2**20, 2**20, tasks) == grid


def test_empty_inputs_and_single_vector_return_no_rows(spark):
    single_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        top_k(single_df, empty_df, 3).collect()
        == top_k(empty_df, single_df, 3).collect()
        == top_k(single_df, single_df, 3).collect()
        == []
    )
    assert top_k(single_df, single_df, 3, skip_own_id=False).collect() == [
        (1, 1, 1, 4_096)
    ]


def test_int64_score_overflow_raises(spark):
    large_values_df = vectors(spark, [(1, [1e12]), (2, [1e12])])
    with pytest.raises(PythonException, match="too large"):
        top_k(large_values_df, large_values_df, 1).collect()
