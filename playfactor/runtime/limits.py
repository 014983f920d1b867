"""Size thresholds and checks used to select execution strategies.

Thresholds never affect results. Each is a session config, so it can be tuned to a cluster's executors.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from playfactor.runtime.files import HadoopFileSystem


@dataclass(frozen=True)
class Limit:
    """An integer session config entry with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in this session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum size of vector data to broadcast or hold in one task. Larger tables are partitioned and shuffled.
VECTOR_BYTES = Limit("spark.playfactor.vectorBytes", 128 << 20)

# Maximum size of the broadcast side of a join, measured from its rows.
BROADCAST_BYTES = Limit("spark.playfactor.broadcastBytes", 64 << 20)

# Keys with more rows than this are treated as skewed and split across several tasks.
HOT_KEY_ROWS = Limit("spark.playfactor.hotKeyRows", 100_000)

# Skew detection is skipped for inputs with at most this many rows, since no key can overload a task.
SMALL_INPUT_ROWS = Limit("spark.playfactor.smallInputRows", 1_000_000)

# A DataFrame is not worth measuring if its inputs exceed this multiple of ``BROADCAST_BYTES``.
_MAX_MEASURED_SIZE_FACTOR = 4


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _should_measure_size(leaves: list, spark: SparkSession) -> bool:
    """Check the input size from plan statistics, without running a job. Spark reports unknown sizes as huge."""
    return sum(
        int(str(leaf.stats().sizeInBytes())) for leaf in leaves
    ) <= _MAX_MEASURED_SIZE_FACTOR * BROADCAST_BYTES.of(spark)


def _row_counts(leaf, spark: SparkSession) -> Iterator[float]:
    """Yield a plan leaf's row count from statistics, per-file counts from Parquet footers, or infinity if unknown."""
    if leaf.stats().rowCount().isDefined():
        yield int(str(leaf.stats().rowCount().get()))
    elif (
        leaf.nodeName() == "LogicalRelation" and leaf.relation().toString() == "parquet"
    ):
        yield from map(
            HadoopFileSystem(spark).parquet_rows, leaf.relation().inputFiles()
        )
    else:
        yield math.inf


def _value_bytes(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"8L + nvl(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            _value_bytes(f"{expr}.{field.name}", field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"8L + 8L * nvl(array_size({expr}), 0)"
    if isinstance(dtype, ArrayType):
        return f"8L + nvl(aggregate({expr}, 0L, (total, item) -> total + {_value_bytes('item', dtype.elementType)}), 0)"
    return "8L"


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, counting numbers as doubles and including overhead."""
    return F.expr(
        " + ".join(
            ["32L", *(_value_bytes(field.name, field.dataType) for field in df.schema)]
        )
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is known to read at most ``SMALL_INPUT_ROWS`` input rows, regardless of compression."""
    spark = df.sparkSession
    leaves = _get_plan_leaves(df)
    max_rows = SMALL_INPUT_ROWS.of(spark)
    counts = (count for leaf in leaves for count in _row_counts(leaf, spark))
    return _should_measure_size(leaves, spark) and all(
        total <= max_rows for total in itertools.accumulate(counts)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits in ``BROADCAST_BYTES``, summing row sizes because compressed size is unreliable."""
    if not _should_measure_size(_get_plan_leaves(df), df.sparkSession):
        return False
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= BROADCAST_BYTES.of(
        df.sparkSession
    )
