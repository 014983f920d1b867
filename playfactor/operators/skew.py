"""Skew-aware joins and partitioning for tables dominated by a few users or tracks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from playfactor.runtime.limits import HOT_KEY_ROWS, fits_broadcast, is_small
from playfactor.runtime.parallel import task_count
from playfactor.runtime.session import create_local_dataframe

# Salt only the most frequent keys to bound the size of the broadcast hot key table. Each remaining
# key accounts for a tiny fraction of the rows and is shuffled without salting.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS = 2_000


def _key_hash(key: str) -> Column:
    """Return a fixed-size hash for a key of any type, including null. A collision only salts an extra key."""
    return xxhash64(lit(key), col(key).cast("string"))


class HotKeys:
    """Keys with more than ``limit`` rows, and the number of salt buckets for each."""

    def __init__(self, key_counts: DataFrame, limit: int):
        spark = key_counts.sparkSession
        num_buckets = least(ceil(col("row_count") / limit), lit(4 * task_count(spark)))
        top_keys = (
            key_counts.filter(col("row_count") > limit)
            .orderBy(desc("row_count"))
            .limit(MAX_HOT_KEYS)
        )
        self._spark = spark
        self._pieces = top_keys.select("key", "key_hash", num_buckets).collect()

    @classmethod
    def from_sample(cls, df: DataFrame, keys: Sequence[str], limit: int) -> "HotKeys":
        """Detect hot keys in several columns in one pass. Sampling affects only partitioning, never results."""
        fraction = min(1.0, _SAMPLED_ROWS / limit)
        key_hashes = [
            struct(lit(key).alias("key"), _key_hash(key).alias("key_hash"))
            for key in keys
        ]
        key_counts = (
            df.select(*keys)
            .sample(fraction, seed=1)
            .select(inline(array(*key_hashes)))
            .groupBy("key", "key_hash")
            .agg((count("*") / fraction).alias("row_count"))
        )
        return cls(key_counts, limit)

    @classmethod
    def from_counts(cls, key_counts: DataFrame, key: str, limit: int) -> "HotKeys":
        """Detect hot keys from a precomputed ``row_count`` per key."""
        return cls(
            key_counts.select(
                lit(key).alias("key"), _key_hash(key).alias("key_hash"), "row_count"
            ),
            limit,
        )

    def __contains__(self, key: str) -> bool:
        """Return whether the column ``key`` contains any hot keys."""
        return any(row.key == key for row in self._pieces)

    def salt(self, df: DataFrame, key: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets, stored in ``_piece``.

        The salt is a hash of the row's values and input partition ID. This also spreads exact duplicates
        and, unlike a random salt, is deterministic across task retries.
        """
        salt_expr = pmod(F.hash(*df.columns, spark_partition_id()), col("_pieces"))
        return self._with_piece(df, key, salt_expr)

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt bucket (``_piece``) of its key."""
        return self._with_piece(df, key, expr("explode(sequence(0, _pieces - 1))"))

    def join(
        self, fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``fact_df`` to a dimension table with few rows per key, salting any hot keys."""
        if key not in self:
            return fact_df.join(dim_df, key, how)
        return (
            self.salt(fact_df, key)
            .join(self.replicate(dim_df, key), [key, "_piece"], how)
            .drop("_piece")
        )

    def isolate(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key``, giving each hot key a dedicated partition."""
        num_shared = task_count(self._spark)
        num_dedicated = sum(row.key == key for row in self._pieces)
        partition_id = coalesce(
            col("_rank"), num_dedicated + pmod(F.hash(key), lit(num_shared))
        )
        return (
            self._with_piece(df, key, partition_id)
            .repartitionById(num_dedicated + num_shared, "_piece")
            .drop("_piece")
        )

    def _with_piece(self, df: DataFrame, key: str, bucket_expr: Column) -> DataFrame:
        ranked_keys = (
            (rank, *row[1:])
            for rank, row in enumerate(row for row in self._pieces if row.key == key)
        )
        hot_keys_df = create_local_dataframe(
            self._spark, ranked_keys, "_rank int, _hash bigint, _pieces int"
        )
        return (
            df.join(F.broadcast(hot_keys_df), _key_hash(key) == col("_hash"), "left")
            .fillna({"_pieces": 1})
            .withColumn("_piece", bucket_expr)
            .drop("_rank", "_hash", "_pieces")
        )


def skew_safe_join(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    broadcast: bool = True,
) -> DataFrame:
    """Join ``fact_df`` to each table in ``dimensions``, a mapping of join key to dimension table.

    The fact table may be arbitrarily skewed, but each dimension must have few rows per key. Dimensions
    measured to be small are broadcast; the rest use a shuffle join with hot keys salted. Disable
    ``broadcast`` for search results, which are expensive to measure and far larger than Spark estimates.
    """
    if not broadcast:
        dimensions = {key: dim_df.hint("merge") for key, dim_df in dimensions.items()}
    joined_df = fact_df
    if is_small(fact_df):
        for key, dim_df in dimensions.items():
            joined_df = joined_df.join(dim_df, key, how)
        return joined_df

    shuffle_keys = [
        key
        for key, dim_df in dimensions.items()
        if not (broadcast and fits_broadcast(dim_df))
    ]
    hot_keys = (
        HotKeys.from_sample(
            fact_df, shuffle_keys, HOT_KEY_ROWS.of(fact_df.sparkSession)
        )
        if shuffle_keys
        else None
    )
    for key, dim_df in dimensions.items():
        if key in shuffle_keys:
            joined_df = hot_keys.join(joined_df, dim_df, key, how)
        else:
            joined_df = joined_df.join(F.broadcast(dim_df), key, how)
    return joined_df


def filter_new_rows(batch_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch_df`` whose unique ``key`` is not in ``existing_df``.

    A plain anti-join shuffles all existing keys, so a small batch is broadcast to prefilter them.
    """
    existing_keys = existing_df.select(key)
    batch_keys = batch_df.select(key)
    if not is_small(existing_keys) and fits_broadcast(batch_keys):
        existing_keys = existing_keys.join(F.broadcast(batch_keys), key, "left_semi")
    return batch_df.join(existing_keys, key, "left_anti")


def find_hot_users(plays: DataFrame, key: str) -> HotKeys | None:
    """Detect users with more than ``HOT_KEY_ROWS`` rows, or return None if the table is small."""
    return (
        None
        if is_small(plays)
        else HotKeys.from_sample(plays, [key], HOT_KEY_ROWS.of(plays.sparkSession))
    )


def partition_by_user(
    df: DataFrame, key: str, hot_keys: HotKeys | None, split_hot_users: bool = False
) -> DataFrame:
    """Repartition so that each user's rows go to one partition and output file, regardless of row count.

    Hot users get a dedicated partition, or are salted across tasks and files if ``split_hot_users`` is set.
    """
    if hot_keys is None or key not in hot_keys:
        return df.repartition(key)
    if split_hot_users:
        return hot_keys.salt(df, key).repartition(key, "_piece").drop("_piece")
    return hot_keys.isolate(df, key)
