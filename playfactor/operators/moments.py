"""Sums of fixed-size arrays over a whole table, such as Gramians."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from playfactor.kernels.arrow import to_matrix


def vector_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their dimension."""
    count, dim = vectors.agg(F.count("*"), F.max(size("features"))).first()
    return count, dim or 0


def sum_arrays(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_func(batch)``, an array of the given shape, over all batches of ``df``.

    Each partition sums its own batches and Spark combines the partial sums element-wise, so only
    one array is collected to the driver regardless of the partition count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_func(batch) for batch in batches if len(batch)), np.zeros(shape)
        ).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "value": total[indices]})

    return sum_by_index(
        df.mapInArrow(sum_partition, "place bigint, value double"), shape
    )


def sum_by_index(partial_sums: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``(place, value)`` rows into an array of the given shape, using ``place`` as the flat index."""
    summed = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(math.prod(shape))
    total[summed["place"].to_numpy()] = summed["value"].to_numpy()
    return total.reshape(shape)


def gramian(vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the Gramian: the sum of the outer product of each ``features`` vector with itself."""

    def compute_batch_gramian(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["features"])
        return matrix.T @ matrix

    return sum_arrays(vectors.select("features"), compute_batch_gramian, (dim, dim))


def mean_and_covariance(
    df: DataFrame, vector_col: str, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population covariance of a vector column.

    This takes two passes, because centring first avoids catastrophic cancellation when the mean is large.
    """
    vectors = df.select(vector_col)
    sums = sum_arrays(
        vectors,
        lambda batch: np.r_[len(batch), to_matrix(batch[0]).sum(axis=0)],
        (dim + 1,),
    )
    count = max(sums[0], 1)
    mean = sums[1:] / count

    def compute_scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
        centred = to_matrix(batch[0]) - mean
        return centred.T @ centred

    return mean, sum_arrays(vectors, compute_scatter_matrix, (dim, dim)) / count
