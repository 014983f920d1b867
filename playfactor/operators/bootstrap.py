"""Distributed bootstrap confidence intervals for a mean."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, percentile, pmod, xxhash64

from playfactor.runtime.parallel import task_count

# Values per bucket: the minimum that justifies a task, and the maximum that one task should hold.
_BUCKET_VALUES = (2_000, 2_000_000)


class Interval(NamedTuple):
    """Sample size, mean and confidence bounds. The mean and bounds are None for an empty sample."""

    count: int
    mean: float | None
    low: float | None
    high: float | None


def bootstrap_mean(
    df: DataFrame,
    key_col: str,
    value_col: str,
    confidence: float = 0.95,
    num_resamples: int = 4_000,
    seed: int = 1,
) -> Interval:
    """Compute a percentile bootstrap confidence interval for the mean of ``value_col``.

    ``df`` must have one row per ``key_col`` and is scanned three times.

    Sampling n of n rows with replacement is equivalent to drawing per-bucket sample sizes from a
    multinomial and then sampling within each bucket. This is therefore the standard bootstrap, not an
    approximation of it, even though no task sees more than one bucket.
    """
    count, mean = df.agg(F.count(value_col), avg(value_col)).first()
    if not count:
        return Interval(0, None, None, None)
    max_buckets, min_buckets = (
        math.ceil(count / bucket_size) for bucket_size in _BUCKET_VALUES
    )
    num_buckets = max(min_buckets, min(max_buckets, task_count(df.sparkSession)))
    bucketed = df.select(
        pmod(xxhash64(key_col), lit(num_buckets)).cast("int").alias("bucket"), value_col
    ).dropna()
    bucket_probs = np.zeros(num_buckets)
    for bucket, size in bucketed.groupBy("bucket").count().collect():
        bucket_probs[bucket] = size / count

    def compute_resample_sums(bucket_rows: pa.Table) -> pa.Table:
        bucket = bucket_rows["bucket"][0].as_py()
        values = np.sort(bucket_rows[value_col].to_numpy())
        shared_rng = np.random.default_rng([seed, 0])
        bucket_rng = np.random.default_rng([seed, 1, bucket])
        sample_sizes = (
            shared_rng.multinomial(count, bucket_probs)[bucket]
            for _ in range(num_resamples)
        )
        sums = [
            values.take(bucket_rng.integers(len(values), size=size)).sum()
            for size in sample_sizes
        ]
        return pa.table({"resample": np.arange(num_resamples), "total": sums})

    groups = bucketed.repartitionById(num_buckets, "bucket").groupBy("bucket")
    partial_sums = groups.applyInArrow(
        compute_resample_sums, "resample bigint, total double"
    )
    means = partial_sums.groupBy("resample").agg((F.sum("total") / count).alias("mean"))
    tail_prob = (1 - confidence) / 2
    return Interval(
        count,
        mean,
        *means.agg(percentile("mean", [tail_prob, 1 - tail_prob])).first()[0],
    )
