"""Per-user ranking metrics.

Metrics are computed from ``positions``, the ascending 1-based ranks of the relevant tracks in the
recommendation list, and ``truth_size``, the user's number of ground-truth tracks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    log2,
    sequence,
    transform,
    try_divide,
)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _discounted_gain(positions: Column) -> Column:
    return _array_sum(transform(positions, lambda position: 1 / log2(position + 1)))


def hits_at_k(positions: Column, k: Column) -> Column:
    """Return the positions of the hits in the top ``k``."""
    return F.filter(positions, lambda position: position <= k)


def precision_sum(positions: Column) -> Column:
    """Sum the precision at each hit: the cumulative hit count divided by the hit's position."""
    return _array_sum(
        transform(positions, lambda position, hit_index: (hit_index + 1) / position)
    )


def average_precision(positions: Column, truth_size: Column) -> Column:
    """Divide ``precision_sum`` by ``truth_size``, even if fewer tracks were recommended.

    Returns 0 if there are no recommendations or no ground truth.
    """
    return coalesce(try_divide(precision_sum(positions), truth_size), lit(0.0))


def ndcg(positions: Column, truth_size: Column) -> Column:
    """Return the discounted cumulative gain (DCG), normalized by the ideal DCG of ``truth_size`` hits."""
    return _discounted_gain(positions) / _discounted_gain(sequence(lit(1), truth_size))
