"""Transforms for model vectors: L2 normalization, inner-product-to-cosine reduction and 2D PCA projection."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt, zip_with

from playfactor.functions.scalars import clean_tag
from playfactor.functions.vectors import (
    dot,
    append_coordinate,
    is_nonzero,
    l2_normalize,
    squared_norm,
)
from playfactor.model import get_vector_dimension
from playfactor.operators.moments import mean_and_covariance


def normalize_features(vectors: DataFrame) -> DataFrame:
    """L2-normalize ``features``, dropping rows with a zero vector."""
    return vectors.filter(is_nonzero("features")).withColumn(
        "features", l2_normalize("features")
    )


def augment_tracks(tracks: DataFrame) -> DataFrame:
    """Add ``norm``, ``max_norm`` and ``augmented``: the vector plus a coordinate that brings its norm to ``max_norm``.

    For a query from ``pad_queries``, cosine similarity then gives the same ranking as the dot product (Bachrach
    et al., RecSys 2014). Vector search services that support only cosine similarity need this form.
    """
    with_norms = tracks.withColumn("_square", squared_norm("features"))
    with_norms = with_norms.withColumn(
        "_largest", with_norms.agg(F.max("_square")).scalar()
    )
    return with_norms.select(
        *tracks.columns,
        sqrt("_square").alias("norm"),
        sqrt("_largest").alias("max_norm"),
        append_coordinate("features", expr("sqrt(_largest - _square)")).alias(
            "augmented"
        ),
    )


def pad_queries(users: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """Return each user's ``user_num_id`` and zero-padded ``query_vector``; both are null for unknown users."""
    return users.join(user_vectors, "user_id", "left").select(
        "user_id",
        col("id").alias("user_num_id"),
        append_coordinate("features", lit(0.0)).alias("query_vector"),
    )


def with_pca_coordinates(vectors: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``: the centred ``features`` projected onto the first two principal components.

    Each component's largest-magnitude entry is made positive, so the projection does not flip between runs.
    """
    mean, covariance = mean_and_covariance(
        vectors, "features", get_vector_dimension(vectors)
    )
    coordinates = {"x": lit(0.0), "y": lit(0.0)}
    centred = vectors.withColumn(
        "_centred", zip_with("features", lit(mean), lambda x, mu: x - mu)
    )
    for name, axis in zip("xy", np.linalg.eigh(covariance).eigenvectors.T[::-1]):
        centred = centred.withColumn(
            f"_{name}_axis", lit(axis * np.sign(axis[np.abs(axis).argmax()]))
        )
        coordinates[name] = dot("_centred", f"_{name}_axis")
    return centred.withColumns(coordinates).select(*vectors.columns, "x", "y")


def build_track_map(
    tracks: DataFrame, tags: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return ``(track_id, x, y, top_tag, release_year)``: each track's 2D projection, with labels for colouring."""
    valid_tags = tags.withColumn("tag", clean_tag(col("tag"))).dropna(
        subset=["tag", "weight"]
    )
    top_tags = valid_tags.groupBy("track_id").agg(
        expr("min(struct(-bigint(weight), tag)).tag AS top_tag")
    )
    years = (
        metadata.filter("release_year > 0")
        .groupBy("track_id")
        .agg(F.min("release_year").alias("release_year"))
    )
    projected = with_pca_coordinates(tracks).select("track_id", "x", "y")
    return projected.join(top_tags, "track_id", "left").join(years, "track_id", "left")
