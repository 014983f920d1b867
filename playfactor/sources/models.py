"""Saving and loading factor models."""

import json
import logging
import time

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from playfactor.model import FactorModel
from playfactor.runtime.files import HadoopFileSystem, join
from playfactor.runtime.session import create_local_dataframe
from playfactor.sources.editions import SnapshotStore, has_snapshots
from playfactor.sources.folder import DataFolder
from playfactor.sources.tables import write_tables

log = logging.getLogger(__name__)


def save_model(model: FactorModel, path: str, **metadata) -> FactorModel:
    """Save a model's factors, raw ids and rank, and return the saved model.

    Any existing model at ``path`` is replaced atomically, so readers never see a partial update.
    ``metadata``, such as hyperparameters and the score, is stored in the manifest. Stale files from
    earlier runs are no longer read; they are listed in a warning but never deleted here.
    """
    store = SnapshotStore(model.users.sparkSession, path)
    store.commit(
        replace={"user_factors": model.users, "track_factors": model.tracks},
        notes={
            **metadata,
            "rank": metadata.get("rank") or model.rank(),
            "private_numbers": model.private_numbers,
        },
    )
    if store.number > 1 and (stale_paths := store.replaced_paths()):
        log.warning(
            "an older model left folders that are safe to delete: %s",
            " ".join(stale_paths),
        )
    return _read_current_model(store)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a trained model from a directory.

    The directory may be the output of ``save_model`` or MLlib's ``ALSModel.save``, or simply contain the
    tables ``user_factors.parquet`` and ``track_factors.parquet``.
    """
    fs = HadoopFileSystem(spark)
    if has_snapshots(spark, path):
        return _read_current_model(SnapshotStore(spark, path))
    if fs.exists(DataFolder(spark, path).path("user_factors")):
        return DataFolder(spark, path).model()
    if fs.exists(join(path, "itemFactors")):
        return from_mllib(ALSModel.load(path))
    raise FileNotFoundError(f"{path} holds no model")


def load_tracks(spark: SparkSession, path: str) -> DataFrame:
    """Load the track factors from a model directory, which need not contain user factors."""
    fs = HadoopFileSystem(spark)
    data = DataFolder(spark, path)
    if fs.exists(data.path("track_factors")) and not has_snapshots(spark, path):
        return data.read("track_factors")
    return load_model(spark, path).tracks


def from_mllib(model: ALSModel) -> FactorModel:
    """Convert an MLlib model to a ``FactorModel``. MLlib has no raw ids, so its numeric ids are cast to strings."""
    return FactorModel(
        model.userFactors.selectExpr(
            "bigint(id) AS id", "features", "string(id) AS user_id"
        ),
        model.itemFactors.selectExpr(
            "bigint(id) AS id", "features", "string(id) AS track_id"
        ),
    )


def save_for_mllib(model: FactorModel, path: str) -> None:
    """Save a model in the format read by MLlib's ``ALSModel.load``. Its ids must fit in 32 bits."""
    spark = model.users.sparkSession
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": spark.version,
        "uid": "playfactor",
        "paramMap": {
            "userCol": "user_num_id",
            "itemCol": "track_num_id",
            "coldStartStrategy": "drop",
        },
        "defaultParamMap": {},
        "rank": model.rank(),
    }
    cast_exprs = "CAST(id AS int)", "CAST(features AS array<float>)"
    factor_tables = {"userFactors": model.users, "itemFactors": model.tracks}
    write_tables(
        {name: df.selectExpr(*cast_exprs) for name, df in factor_tables.items()}, path
    )
    create_local_dataframe(spark, [[json.dumps(metadata)]], "value string").coalesce(
        1
    ).write.text(join(path, "metadata"))


def _read_current_model(store: SnapshotStore) -> FactorModel:
    return FactorModel(
        store.read("user_factors"),
        store.read("track_factors"),
        store.notes["private_numbers"],
    )
