"""Data types shared between jobs: id dictionaries, hyperparameters, factor models and search indexes."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from playfactor.kernels.arrow import to_matrix

# The two sides of a model, in the order used by every (users, tracks) pair of tables.
KINDS = ("user", "track")

LIST_LENGTH = 500


class Dictionaries(NamedTuple):
    """Mappings from raw ids to numeric ids: ``users`` has ``(user_id, user_num_id)``, and likewise for ``tracks``."""

    users: DataFrame
    tracks: DataFrame


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters for one ALS fit.

    A row with a positive count has confidence ``1 + alpha * count``. Each vector is regularized by
    ``reg_param`` times its number of such rows. ``seed`` controls the random initialization.
    """

    rank: int = 10
    reg_param: float = 0.1
    alpha: float = 1.0
    iterations: int = 10
    seed: int = 1

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1:
            raise ValueError(f"rank and iterations must be at least 1: {self}")
        if not (self.reg_param >= 0 and self.alpha >= 0):
            raise ValueError(f"reg_param and alpha must not be negative: {self}")


# The best-scoring hyperparameters from past searches on full listening histories.
BEST_KNOWN_PARAMS = Hyperparameters(rank=90, reg_param=4.0, alpha=30.0)


@dataclass(frozen=True)
class FactorModel:
    """User and track factor vectors, whose dot product is the track's score for the user.

    ``users`` has ``(id, features, user_id)`` and ``tracks`` has ``(id, features, track_id)``, where
    ``id`` is the model's numeric id. Both stay distributed. A model trained on raw plays sets
    ``private_numbers``, since no encoded table shares its numeric ids. A model trained on an encoded
    table keeps that table's ids.
    """

    users: DataFrame
    tracks: DataFrame
    private_numbers: bool = False

    @property
    def dictionaries(self) -> Dictionaries:
        """The model's mappings from raw ids to numeric ids."""
        return Dictionaries(
            self.users.selectExpr("user_id", "id AS user_num_id"),
            self.tracks.selectExpr("track_id", "id AS track_num_id"),
        )

    def rank(self) -> int:
        """Return the vector dimension, or 0 if the model is empty."""
        return get_vector_dimension(self.tracks) or get_vector_dimension(self.users)

    def export(self) -> DataFrame:
        """Return all vectors as one DataFrame of ``(side, id, label, features)``."""
        users = self.users.selectExpr(
            "'user' AS side", "id", "user_id AS label", "features"
        )
        tracks = self.tracks.selectExpr(
            "'track' AS side", "id", "track_id AS label", "features"
        )
        return users.unionByName(tracks)


class SearchIndex(NamedTuple):
    """An inverted file (IVF) index.

    ``postings`` holds each track with its ``cell`` and its squared distance (``offset``) from the centroid.
    ``cells`` has one row per non-empty ``cell`` in ascending order: its number of ``tracks``, their summed
    ``offsets`` and ``bytes``, their ``max_norm``, its size at training time (``learned``), and its ``centroid``.
    """

    cells: pa.Table
    postings: DataFrame

    @property
    def centroids(self) -> np.ndarray:
        """The centroids as the rows of a matrix."""
        return to_matrix(self.cells["centroid"])


def get_vector_dimension(vectors: DataFrame) -> int:
    """Return the length shared by all ``features`` arrays, or 0 if the DataFrame is empty."""
    first_row = vectors.select(size("features")).first()
    return first_row[0] if first_row else 0
