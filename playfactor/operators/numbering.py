"""Consecutive, globally ordered row numbers without shuffling to a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from playfactor.runtime.scratch import Scratch

# Maximum number of rows that each integer type can index from 0.
_TYPE_CAPACITY = {"smallint": 2**15, "int": 2**31, "bigint": 2**63}


def number_rows(
    df: DataFrame,
    order_by: list[Column],
    output_col: str,
    scratch: Scratch,
    dtype: str = "int",
) -> DataFrame:
    """Add consecutive zero-based row numbers as ``output_col``, sorted by ``order_by``, which must have no ties.

    The rows are range-partitioned, sorted and materialized so that their positions are stable.
    Only one count per partition is collected, to offset that partition's local ids. The row
    numbers are cast to ``dtype``; an ``OverflowError`` is raised if there are too many rows for it.
    """
    capacity = _TYPE_CAPACITY[dtype]
    materialized = scratch.table(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_run": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        materialized.groupBy("_run").agg(F.min("_serial"), count("*")).collect()
    )

    offsets = [0] * (
        1 + max((partition_id for partition_id, *_ in partition_stats), default=0)
    )
    total_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total_rows - first_id
        total_rows += row_count
    if total_rows > capacity:
        raise OverflowError(
            f"{total_rows} rows cannot be numbered as {dtype}; ask for a wider type"
        )
    row_number = expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_run]"
    )
    return materialized.select(*df.columns, row_number.cast(dtype).alias(output_col))
