"""Shared filters and aggregations for ``(user_id, count, track_id)`` tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from playfactor.functions.counts import reshaped_count
from playfactor.functions.scalars import has_ids


def union_with_label(tables: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, prepending ``label_col`` with the name of each row's source table."""
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def filter_trainable(plays: DataFrame) -> DataFrame:
    """Keep the rows that are valid for training: non-null ids and a non-negative count."""
    return plays.filter(has_ids() & (col("count") >= 0))


def heard(plays: DataFrame) -> DataFrame:
    """Keep the rows that record actual plays: non-null ids and a positive count."""
    return plays.filter(has_ids() & (col("count") > 0))


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return df.select("user_id").dropna().distinct()


def distinct_pairs(plays: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, track_id)`` pairs with non-null ids, regardless of count."""
    return plays.filter(has_ids()).select("user_id", "track_id").distinct()


def with_variant(plays: DataFrame, variant: str) -> DataFrame:
    """Apply the ``variant`` transform to ``count``. Rows that become 0 are kept, preserving their users and tracks."""
    return plays.withColumn("count", reshaped_count(variant))


def count_track_listeners(plays: DataFrame) -> DataFrame:
    """Count the distinct users who played each track, as ``(track_id, listeners)``."""
    return (
        distinct_pairs(heard(plays))
        .groupBy("track_id")
        .agg(count("*").alias("listeners"))
    )


def history_sizes(plays: DataFrame) -> DataFrame:
    """Count the distinct tracks that each user played, as ``(user_id, history)``."""
    return (
        distinct_pairs(heard(plays)).groupBy("user_id").agg(count("*").alias("history"))
    )


def count_listens(listens: DataFrame) -> DataFrame:
    """Aggregate listen events into play counts, deduplicating redelivered events."""
    deduplicated = (
        listens.filter(has_ids()).select("listen_id", "user_id", "track_id").distinct()
    )
    return deduplicated.groupBy("user_id", "track_id").count()
