"""Access to the service's tables, stored under their standard names in one directory."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.model import FactorModel
from playfactor.runtime.files import join
from playfactor.runtime.parallel import run_concurrently
from playfactor.sources import schemas
from playfactor.sources.tables import Splits, read_splits, read_table

TABLES = {
    "plays_train": schemas.PLAYS,
    "plays_validation": schemas.PLAYS,
    "plays_test": schemas.PLAYS,
    "user_factors": schemas.USER_FACTORS,
    "track_factors": schemas.TRACK_FACTORS,
    "ranked_lists": schemas.RANKED_LISTS,
    "listens": schemas.LISTENS,
    "track_metadata": schemas.TRACK_METADATA,
    "track_tags": schemas.TRACK_TAGS,
    "track_audio": schemas.TRACK_AUDIO,
    "tuning_trials": schemas.TUNING_TRIALS,
}


class DataFolder:
    """A reader for ``TABLES``, each a file or directory named ``<name>.parquet``. Unused tables need not exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table and validate its schema."""
        return read_table(self.spark, self.path(name), TABLES[name])

    def split_paths(self) -> list[str]:
        """Return the paths of the training, validation and test splits."""
        return [self.path(f"plays_{split}") for split in Splits._fields]

    def splits(self) -> Splits:
        """Read the training, validation and test splits."""
        return read_splits(self.spark, *self.split_paths())

    def model(self) -> FactorModel:
        """Load a model from the user and track factor tables."""
        return FactorModel(
            *run_concurrently(self.spark, self.read, ("user_factors", "track_factors"))
        )
