"""SparkSession creation and related helpers."""

import threading
import time
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Per session: the count of active ``short_lived_shuffles`` contexts, and the stack that restores the config at zero.
_active_context_counts: Counter[SparkSession] = Counter()
_restore_stacks: dict[SparkSession, ExitStack] = {}
_context_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and executor settings come from ``spark-submit``."""
    defaults = {"spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC"}
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context. Intended for steps that end by writing a table.

    Contexts may overlap across threads; cleanup stays enabled until the last one exits.
    """
    with _context_lock:
        if not _active_context_counts[spark]:
            _restore_stacks[spark] = ExitStack()
            _restore_stacks[spark].enter_context(
                temporary_settings(spark, _SHUFFLE_CLEANUP_CONF)
            )
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _context_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _restore_stacks.pop(spark).close()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per trial) whose exact size is known to the planner."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns defined in ``columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


class Stopwatch:
    """A context manager that records elapsed wall-clock time in its ``seconds`` attribute."""

    def __enter__(self) -> "Stopwatch":
        self._start = time.perf_counter()
        return self

    def __exit__(self, *_) -> None:
        self.seconds = time.perf_counter() - self._start
