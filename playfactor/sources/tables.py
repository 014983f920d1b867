"""Parquet table I/O: schema-validated reads, and writes that keep each user's rows co-located."""

import logging
import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playfactor.runtime.files import HadoopFileSystem, join
from playfactor.runtime.parallel import run_concurrently
from playfactor.sources import schemas
from playfactor.sources.editions import SnapshotStore, has_snapshots
from playfactor.sources.schemas import conform_to_schema

log = logging.getLogger(__name__)

REPLACED = "_replaced"


class Splits(NamedTuple):
    """Training, validation and test plays. Held-out users have the other half of their history in ``train``."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame

    def named(self) -> dict[str, DataFrame]:
        """Return all three splits, keyed by name."""
        return self._asdict()

    def held_out(self) -> dict[str, DataFrame]:
        """Return the validation and test splits, keyed by name."""
        return {"validation": self.validation, "test": self.test}


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, or the table's current snapshot if it is in a snapshot store."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if folder and not folder.endswith("/") and has_snapshots(spark, folder):
        return SnapshotStore(spark, folder).read(name)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table and conform it to ``schema``, failing fast on missing or incompatible columns."""
    return conform_to_schema(open_table(spark, path), schema, path)


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ``(user_id, count, track_id)`` rows."""
    return read_table(spark, path, schemas.PLAYS)


def read_splits(
    spark: SparkSession, train_path: str, validation_path: str, test_path: str
) -> Splits:
    """Read the three raw splits."""
    return Splits(
        *run_concurrently(
            spark,
            lambda path: read_plays(spark, path),
            (train_path, validation_path, test_path),
        )
    )


def as_interactions(df: DataFrame, table_name: str) -> DataFrame:
    """Convert raw plays, encoded plays or a count variant of either to ``(user_id, count, track_id)``.

    Encoded ids are cast to strings and used as raw ids, matching models trained on encoded tables.
    """
    if schemas.is_encoded(df):
        return conform_to_schema(
            df, schemas.WEIGHTED_ENCODED_PLAYS, table_name
        ).selectExpr(
            "string(user_num_id) AS user_id",
            "count",
            "string(track_num_id) AS track_id",
        )
    return conform_to_schema(df, schemas.WEIGHTED_PLAYS, table_name)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read any plays table used for model training or evaluation; see ``as_interactions``."""
    return as_interactions(open_table(spark, path), path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per partition, and return the written table. Fails if ``path`` exists.

    A ``_SUCCESS`` marker is written on completion, regardless of the cluster's defaults.
    """
    options = {
        "maxRecordsPerFile": "0",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Stage ``df`` as plain Parquet, then swap it into ``<folder>/<name>`` for external readers.

    An interrupted run leaves the previous version in place. The swap takes two renames, which are near-instant
    on a hierarchical file system. The previous version is moved to ``<folder>/_replaced``.
    """
    fs = HadoopFileSystem(df.sparkSession)
    path = join(folder, name)
    staging_path = fs.new_path(folder, f"_{name}")
    backup_path = join(folder, REPLACED, f"{name}-{time.time_ns()}")
    try:
        write_table(df, staging_path)
        if fs.exists(path):
            fs.move(path, backup_path)
            log.info("the previous edition of %s is kept at %s", path, backup_path)
        fs.move(staging_path, path)
    finally:
        if fs.exists(backup_path) and not fs.exists(path):
            fs.move(backup_path, path)
        fs.discard(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<folder>/<name>``. Fails before writing if any target path exists."""
    spark = next(iter(tables.values())).sparkSession
    HadoopFileSystem(spark).require_absent(*(join(folder, name) for name in tables))
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], join(folder, name)), tables
    )
    return dict(zip(tables, written_dfs))
