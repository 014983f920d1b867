"""Double-precision arithmetic on array columns. Vectors are passed by column name."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array_append, array_repeat, col, expr, lit, sqrt


def dot(left: str, right: str) -> Column:
    """Return the dot product, summed from the first coordinate to the last to match search scoring."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, p) -> sum + p)"
    )


def squared_norm(vector: str) -> Column:
    """Return the squared L2 norm."""
    return expr(f"aggregate({vector}, 0D, (sum, a) -> sum + double(a) * a)")


def norm(vector: str) -> Column:
    """Return the L2 norm."""
    return sqrt(squared_norm(vector))


def is_nonzero(vector: str) -> Column:
    """Check whether any coordinate is non-zero."""
    return expr(f"exists({vector}, a -> a != 0)")


def l2_normalize(vector: str) -> Column:
    """Scale a non-zero vector to unit L2 norm.

    Dividing inside ``aggregate`` prevents the optimizer from recomputing the norm for every coordinate.
    """
    finish_expr = f"square -> transform({vector}, a -> a / sqrt(square))"
    return expr(
        f"aggregate({vector}, 0D, (sum, a) -> sum + double(a) * a, {finish_expr})"
    )


def append_coordinate(vector: str, value: Column) -> Column:
    """Append a coordinate to the vector, returning null if the vector is null."""
    return array_append(col(vector).cast("array<double>"), value)


def zeros(length: int) -> Column:
    """Return a zero vector of the given length."""
    return array_repeat(lit(0.0), length)


def seeded_random_vector(key: str, length: int, seed: int) -> Column:
    """Return a random float vector of roughly unit norm that depends only on the ``key`` column and the seed.

    Unlike ``rand``, it is deterministic across partitioning and retries.
    """
    scale = math.sqrt(3 / length) / 2**63
    coordinate_expr = f"(source, place) -> float(xxhash64(source, place) * {scale!r}D)"
    return expr(
        f"transform(array_repeat(xxhash64({seed}L, {key}), {length}), {coordinate_expr})"
    )
