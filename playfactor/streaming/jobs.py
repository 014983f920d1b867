"""Streaming jobs that read from folders of incoming Parquet files.

If ``every`` is set to a trigger interval such as ``"1 minute"``, a job runs until it is stopped. Otherwise it
processes the available files and returns its table. Either way, restarting with the same ``output_folder``
resumes from the checkpoint. For other sources, such as Kafka, pass a stream to the ``start_`` functions instead.
"""

from pyspark.sql import DataFrame, SparkSession

from playfactor.model import LIST_LENGTH, SearchIndex
from playfactor.sources import schemas
from playfactor.sources.indexes import load_index
from playfactor.sources.models import load_model, load_tracks
from playfactor.sources.tables import read_table
from playfactor.streaming import counts, monitors, serving
from playfactor.streaming.runner import read_stream


def count_listens(
    spark: SparkSession,
    listens_path: str,
    output_folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate incoming listens into the play counts table used for training."""
    listens = read_stream(spark, listens_path, schemas.LISTENS, files_per_batch)
    counts.start_listen_counts(listens, output_folder, every).awaitTermination()
    return counts.read_listen_counts(spark, output_folder)


def encode_plays(
    spark: SparkSession,
    plays_path: str,
    model_path: str,
    output_folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Encode incoming plays with a saved model's numeric ids, and quarantine those that cannot be encoded."""
    plays = read_stream(spark, plays_path, schemas.PLAYS, files_per_batch)
    dictionaries = load_model(spark, model_path).dictionaries
    counts.start_encoding(plays, dictionaries, output_folder, every).awaitTermination()
    encoded, quarantined = counts.read_encoded(spark, output_folder)
    return encoded.unionByName(quarantined)


def rank_daily_tracks(
    spark: SparkSession,
    listens_path: str,
    output_folder: str,
    k: int = LIST_LENGTH,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each day's top tracks by distinct listeners from incoming listens."""
    listens = read_stream(spark, listens_path, schemas.LISTENS, files_per_batch)
    counts.start_daily_top_tracks(listens, output_folder, k, every).awaitTermination()
    return counts.read_daily_top_tracks(spark, output_folder)


def watch_hit_rate(
    spark: SparkSession,
    listens_path: str,
    lists_path: str,
    output_folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each ranker's daily hit rate: how often users play a track that it recommended to them."""
    listens = read_stream(spark, listens_path, schemas.LISTENS, files_per_batch)
    ranked_lists = read_table(spark, lists_path, schemas.RANKED_LISTS)
    monitors.start_list_hit_rate(
        listens, ranked_lists, output_folder, every
    ).awaitTermination()
    return monitors.read_list_hit_rate(spark, output_folder)


def watch_staleness(
    spark: SparkSession,
    listens_path: str,
    model_path: str,
    output_folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the daily share of listens whose user or track is unknown to a saved model."""
    listens = read_stream(spark, listens_path, schemas.LISTENS, files_per_batch)
    dictionaries = load_model(spark, model_path).dictionaries
    monitors.start_model_staleness(
        listens, dictionaries, output_folder, every
    ).awaitTermination()
    return monitors.read_model_staleness(spark, output_folder)


def answer_users(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_folder: str,
    k: int = LIST_LENGTH,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Generate top ``k`` recommendations from a saved model, once per requested user."""
    requests = read_stream(spark, requests_path, schemas.USERS, files_per_batch)
    model = load_model(spark, model_path)
    serving.start_recommendations(
        requests, model, output_folder, k, every
    ).awaitTermination()
    return serving.read_recommendations(spark, output_folder)


def update_user_vectors(
    spark: SparkSession,
    listens_path: str,
    model_path: str,
    output_folder: str,
    reg_param: float = 0.1,
    alpha: float = 1.0,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update user vectors from incoming listens, holding a saved model's track vectors fixed."""
    listens = read_stream(spark, listens_path, schemas.LISTENS, files_per_batch)
    tracks = load_tracks(spark, model_path)
    serving.start_user_vectors(
        listens, tracks, output_folder, reg_param, alpha, every
    ).awaitTermination()
    return serving.read_user_vectors(spark, output_folder)


def update_index(
    spark: SparkSession,
    vectors_path: str,
    index_path: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> SearchIndex:
    """Add incoming track vectors to a stored search index."""
    tracks = read_stream(spark, vectors_path, schemas.TRACK_FACTORS, files_per_batch)
    serving.start_index_updates(tracks, index_path, every).awaitTermination()
    return load_index(spark, index_path)
