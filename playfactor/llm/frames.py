"""DataFrame helpers that are robust to key skew. None of them uses Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from playfactor.runtime.limits import fits_broadcast
from playfactor.runtime.parallel import task_count

# Parquet write options that keep read batches small when rows are kilobytes to megabytes in size.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` from the rows with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a decimal string, modulo ``num_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest ``doc_id`` hashes, shuffling only about twice that many."""
    fraction = min(1.0, (2 * max_rows + 100) / max(1, df.count()))
    sample_hash = shiftrightunsigned(xxhash64(lit("sample"), "doc_id"), 1)
    return (
        df.filter(sample_hash <= fraction * 2.0**63)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def salt(spark: SparkSession, column: str) -> Column:
    """Return a salt in ``[0, task_count)``, hashed from ``column`` so it is deterministic across task retries."""
    return pmod(xxhash64(column), lit(task_count(spark))).cast("int")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` on ``keys`` with a ``lookup`` table that has few rows per join key.

    Each key's rows are spread across all tasks by salting on ``spread_by``, and lookup rows are replicated
    only for the salts that need them. ``df`` is read twice, so pass a materialised table.
    """
    salted = df.withColumn("_salt", salt(df.sparkSession, spread_by))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` on ``doc_id`` with the materialised ``ids``, which are broadcast if small enough."""
    doc_ids = ids.select("doc_id").alias("listed")
    doc_ids = broadcast(doc_ids) if fits_broadcast(doc_ids) else doc_ids.hint("merge")
    return docs.alias("docs").join(
        doc_ids, col("docs.doc_id") == col("listed.doc_id"), how
    )


def with_running_total(
    df: DataFrame,
    output_column: str,
    weight: Column,
    identity: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column``: the sum of ``weight`` over all preceding rows, grouped by the ``within`` columns.

    Rows are ordered by a hash of the ``identity`` columns. The hash range is split into buckets that are
    summed in parallel, so no group is processed by a single task, and the result does not depend on the
    number of buckets. ``df`` is read twice, so pass a materialised table.
    """
    sort_key = xxhash64(*identity)
    bucket_bits = (2 * task_count(df.sparkSession)).bit_length()
    bucketed = df.withColumn("_lane", shiftright(sort_key, 64 - bucket_bits))
    bucket_keys = [*within, "_lane"]

    def sum_preceding(
        value: Column, keys: Sequence[str], *order_by: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *bucket_keys,
            sum_preceding(col("_weight"), within, "_lane").alias("_lane_start")
        )
    )
    return (
        bucketed.join(bucket_offsets.hint("shuffle_hash"), bucket_keys)
        .withColumn(
            output_column,
            col("_lane_start")
            + sum_preceding(weight, bucket_keys, sort_key, *identity),
        )
        .drop("_lane", "_lane_start")
    )
