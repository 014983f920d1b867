"""Scratch storage for intermediate results that must survive executor loss."""

import pickle
import tempfile
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from playfactor.runtime.files import HadoopFileSystem
from playfactor.runtime.parallel import run_concurrently


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playfactor-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared checkpoint directory."""
    return HadoopFileSystem(spark).new_path(shared_folder(spark), prefix)


class _PickleByValue:
    """A wrapper that unpickles as ``value``, even on executors that cannot import the value's class."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


class Scratch(ExitStack):
    """A context manager that owns caches, broadcasts and intermediate tables, and releases them on exit.

    DataFrames that depend on these resources are valid only inside the ``with`` block. Pass a DataFrame
    through ``result`` to use it afterwards.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.spark = spark
        self._holds_data = False
        self._broadcasts = self.enter_context(ExitStack())

    def path(self, prefix: str) -> str:
        """Generate a unique path in the shared checkpoint directory, to be deleted on exit."""
        path = scratch_path(self.spark, prefix)
        self._holds_data = True
        self.callback(HadoopFileSystem(self.spark).discard, path)
        return path

    def table(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``df`` as Parquet in scratch storage with the given write ``options``, and read it back.

        This truncates the lineage and gives the planner accurate size statistics.
        """
        return self._stored(df, self.path("table"), options)

    def result(self, df: DataFrame) -> DataFrame:
        """Return a version of ``df`` that stays valid after this context releases its tables and caches.

        If there are any, ``df`` is materialized. Otherwise it stays lazy and Spark garbage-collects its broadcasts.
        """
        if self._holds_data:
            return self._stored(df, scratch_path(self.spark, "result"), None)
        self._broadcasts.pop_all()
        return df

    def result_with_broadcasts(self, df: DataFrame) -> DataFrame:
        """Like ``result``, but always keep the existing broadcasts alive for downstream lazy transformations."""
        result_df = self.result(df)
        self._broadcasts.pop_all()
        return result_df

    def _stored(
        self, df: DataFrame, path: str, options: Mapping[str, str] | None
    ) -> DataFrame:
        df.write.options(**options or {}).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several independent DataFrames concurrently; see ``table``."""
        return run_concurrently(self.spark, self.table, dfs)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` on the executors until exit. Lost partitions are recomputed from its lineage."""
        self._holds_data = True
        self.callback(df.unpersist)
        return df.persist()

    def broadcast(self, value: object) -> Broadcast:
        """Broadcast ``value`` to all executors. The caller is responsible for checking its size."""
        broadcast_var = self.spark.sparkContext.broadcast(_PickleByValue(value))
        self._broadcasts.callback(broadcast_var.destroy)
        return broadcast_var
