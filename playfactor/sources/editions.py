"""Snapshot-based commits for jobs that must update several plain Parquet tables atomically.

A commit writes data to new directories, then adds a versioned JSON manifest listing the directories of each
table. Readers use the latest manifest, so an interrupted commit leaves the previous snapshot intact.
Superseded data is deleted if the same process wrote it; ``replaced_paths`` lists the rest for manual cleanup.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playfactor.runtime.files import HadoopFileSystem, join
from playfactor.runtime.parallel import run_concurrently, task_count

# Integer partition column. Each partition can be overwritten independently.
PART = "part"

_MANIFESTS = "_editions"


def has_snapshots(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a snapshot manifest directory."""
    return HadoopFileSystem(spark).exists(join(folder, _MANIFESTS))


class SnapshotStore:
    """Versioned tables stored in ``folder``. Supports only one writer at a time.

    ``buckets``, the partition count for hash-partitioned tables, is fixed by the first snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark)
        latest_manifest_path = next(
            self._files.children(join(folder, _MANIFESTS), "*.json"), None
        )
        manifest = (
            self._files.read_json(latest_manifest_path) if latest_manifest_path else {}
        )
        self.number: int = manifest.get("number", 0)
        self.buckets: int = manifest.get("buckets") or task_count(spark)
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """Read a table from the current snapshot, optionally pruned to the partitions in ``parts``."""
        if name not in self:
            raise FileNotFoundError(f"{self.folder} has no complete edition of {name}")
        schema = StructType.fromJson(self._tables[name]["schema"])
        paths = self._tables[name]["parts"]
        selected = (
            paths
            if parts is None
            else paths.keys() & {f"{PART}={part}" for part in parts}
        )
        return self.spark.read.schema(schema).parquet(
            *(join(self.folder, paths[part]) for part in sorted(selected))
        )

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        rewrite: Mapping[str, DataFrame] | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Commit a new snapshot. ``rewrite`` performs a dynamic partition overwrite on the ``PART`` column.

        Data is not repartitioned before writing, so each task writes one file per ``PART`` value.
        ``notes`` is JSON metadata that, if given, replaces that of the previous snapshot.
        """
        writers = {
            self._replaced: replace,
            self._appended: append,
            self._rewritten: rewrite,
        }
        changes = [
            (write_fn, name, df)
            for write_fn, tables in writers.items()
            for name, df in (tables or {}).items()
        ]

        def apply_change(change: tuple) -> tuple[str, dict]:
            write_fn, name, df = change
            path = self._files.new_path(
                join(self.folder, name), f"{self.number + 1:010d}"
            )
            return name, write_fn(df, path, self._tables.get(name, {}).get("parts", {}))

        version = self.number + 1
        tables = self._tables | dict(
            run_concurrently(self.spark, apply_change, changes)
        )
        notes = self.notes if notes is None else dict(notes)
        manifest = {
            "number": version,
            "buckets": self.buckets,
            "notes": notes,
            "tables": tables,
        }
        self._files.write_json(
            join(self.folder, _MANIFESTS, f"{version:010d}.json"), manifest
        )

        previous_paths = self._paths_in_use()
        self.number, self.notes, self._tables = version, notes, tables
        for path in previous_paths - self._paths_in_use():
            self._files.discard(path)

    def replaced_paths(self) -> list[str]:
        """List directories from earlier runs that the current snapshot does not reference. They are safe to delete."""
        in_use = self._paths_in_use()
        data_dirs = [
            path
            for name in self._tables
            for path in self._files.children(join(self.folder, name))
        ]
        parts = [
            part
            for path in in_use.intersection(data_dirs)
            for part in self._files.children(path, f"{PART}=*")
        ]
        return sorted({*data_dirs, *parts} - in_use)

    def _paths_in_use(self) -> set[str]:
        """Return the partition directories and per-write output directories that the current snapshot references."""
        split_paths = [
            path.split("/")
            for table in self._tables.values()
            for path in table["parts"].values()
        ]
        return {
            join(self.folder, *segments[:depth])
            for segments in split_paths
            for depth in (2, 3)
        }

    def _relative(self, path: str) -> str:
        return path.removeprefix(join(self.folder, ""))

    def _replaced(self, df: DataFrame, path: str, _: dict) -> dict:
        return self._appended(df, path, {})

    def _appended(self, df: DataFrame, path: str, existing_parts: dict) -> dict:
        df.write.parquet(path)
        new_parts = {f"edition={self.number + 1}": self._relative(path)}
        return {"schema": df.schema.jsonValue(), "parts": existing_parts | new_parts}

    def _rewritten(self, df: DataFrame, path: str, existing_parts: dict) -> dict:
        df.write.partitionBy(PART).parquet(path)
        new_parts = {
            part.rpartition("/")[2]: self._relative(part)
            for part in self._files.children(path, f"{PART}=*")
        }
        if not new_parts:
            self._files.discard(path)
        return {
            "schema": df.drop(PART).schema.jsonValue(),
            "parts": existing_parts | new_parts,
        }
