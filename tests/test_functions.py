"""Test column expressions against hand-computed results."""

import math

import pytest
from pyspark.sql.functions import avg, col, lit

from playfactor.functions import ranking, scalars, vectors
from playfactor.runtime.session import create_local_dataframe


def values(spark, inputs, data_type, expression):
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(inputs), f"count {data_type}")
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    "positions, truth_size, expected",
    [
        ([1, 3], 2, 5 / 6),
        ([3], 1, 1 / 3),
        ([1, 2], 4, 0.5),
        ([1, 2], 1, 2.0),
        ([], 0, 0),
        ([], 1, 0),
        (None, 1, 0),
    ],
)
def test_average_precision(spark, positions, truth_size, expected):
    expression = ranking.average_precision(col("count"), lit(truth_size))
    assert values(spark, [positions], "array<int>", expression) == pytest.approx(
        [expected]
    )


def test_is_finite_is_false_for_infinity_nan_and_null(spark):
    numbers = [0.0, -1e300, math.inf, -math.inf, math.nan, None]
    assert (
        values(spark, numbers, "double", scalars.is_finite(col("count")))
        == [True, True] + [False] * 4
    )


def test_samples_have_expected_size_and_are_nested(spark):
    def sample_ids(fraction, seed=1, partitions=1):
        df = spark.range(0, 20_000, numPartitions=partitions)
        return {
            row.id
            for row in df.filter(scalars.in_sample(["id"], fraction, seed)).collect()
        }

    assert abs(len(sample_ids(0.05)) - 1_000) < 150
    assert (
        sample_ids(0.05) == sample_ids(0.05, partitions=7) != sample_ids(0.05, seed=2)
    )
    assert (
        set()
        == sample_ids(0)
        < sample_ids(0.05)
        < sample_ids(0.25)
        < sample_ids(1)
        == set(range(20_000))
    )


@pytest.mark.parametrize("fraction", [0.00004, 1 / 3, -0.1, 1.5])
def test_in_sample_rejects_invalid_fraction(spark, fraction):
    with pytest.raises(ValueError, match="in steps of"):
        scalars.in_sample(["id"], fraction, seed=1)


def test_random_vectors_have_approximately_unit_norm(spark):
    vectors_df = spark.range(500).select(
        vectors.seeded_random_vector("id", 30, seed=1).alias("vector")
    )
    assert vectors_df.agg(avg(vectors.squared_norm("vector"))).first()[
        0
    ] == pytest.approx(1, abs=0.03)
    assert vectors_df.distinct().count() == 500
