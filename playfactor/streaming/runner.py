"""Shared streaming utilities: file sources and an exactly-once ``foreachBatch`` sink.

A job stores its checkpoint and its tables in one folder. Each batch commits one snapshot of the
tables, which records the batch id, so a batch that Spark replays after a restart is skipped.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playfactor.runtime.files import HadoopFileSystem, join
from playfactor.runtime.parallel import task_count
from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import temporary_settings
from playfactor.sources.editions import SnapshotStore

# Duplicates can arrive weeks late, so no watermark bounds the state. RocksDB keeps it on disk, not on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopFileSystem(spark).is_file(path):
        # The file source accepts only directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


class MicroBatch(NamedTuple):
    """A micro-batch's ``rows``, the ``tables`` committed by earlier batches, and scratch space."""

    rows: DataFrame
    number: int
    tables: SnapshotStore
    scratch: Scratch

    def stored_rows(self) -> DataFrame:
        """Materialize the rows as a scratch table, for jobs that reuse or join them.

        This avoids recomputation and gives Spark size statistics for planning downstream operations.
        """
        return self.scratch.table(self.rows)

    def commit(self, **changes: Mapping[str, DataFrame]) -> None:
        """Commit all of this batch's changes together with its batch id; see ``SnapshotStore.commit``."""
        self.tables.commit(**changes, notes={"batch": self.number})


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes the new and updated rows of ``stream`` to ``process_batch``.

    If ``every`` is set to a trigger interval such as ``"1 minute"``, the query keeps running. Otherwise
    it processes the available input and stops.
    """
    spark = stream.sparkSession
    store = SnapshotStore(spark, folder)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch", -1):
            # This batch is already committed, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with Scratch(spark) as scratch:
            process_batch(MicroBatch(batch_df, batch_id, store, scratch))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", join(folder, "_checkpoint")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = {
        **_ROCKSDB_STATE_CONF,
        "spark.sql.shuffle.partitions": task_count(spark),
    }
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with temporary_settings(spark, missing_settings):
        return writer.foreachBatch(process_batch_once).start()
