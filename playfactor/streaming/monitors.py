"""Streaming queries that monitor daily recommendation hit rate and model staleness.

Their tables hold a few totals per day, which each batch updates incrementally.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playfactor.functions.scalars import utc_date
from playfactor.model import Dictionaries
from playfactor.operators.encoding import with_numeric_ids
from playfactor.operators.skew import skew_safe_join
from playfactor.sources.editions import SnapshotStore
from playfactor.sources.upserts import KeyedTable
from playfactor.streaming.counts import deduplicate_listens
from playfactor.streaming.runner import MicroBatch, start


def _upsert_sums(batch: MicroBatch, table: KeyedTable, metrics: DataFrame) -> None:
    if table.name in batch.tables:
        metrics = metrics.unionByName(batch.tables.read(table.name))
    batch.commit(replace={table.name: table.combined(metrics)})


def start_list_hit_rate(
    listens: DataFrame, lists: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count, per ranker and UTC play date, its users' listens and hits (listens to a recommended track)."""
    recommended = lists.selectExpr(
        "user_id", "ranker", "recommendations.track_id AS listed"
    )
    play_date = utc_date(col("played_at")).alias("play_date")
    dated_listens = deduplicate_listens(listens.dropna(subset="played_at")).select(
        "user_id", "track_id", play_date
    )
    hits_table = KeyedTable("hits", ["ranker", "play_date"])

    def process_batch(batch: MicroBatch) -> None:
        metrics = skew_safe_join(
            batch.stored_rows(), {"user_id": recommended}
        ).selectExpr(
            "ranker",
            "play_date",
            "1 AS listen_count",
            "int(array_contains(listed, track_id) IS TRUE) AS hits",
        )
        _upsert_sums(batch, hits_table, metrics)

    return start(dated_listens, folder, process_batch, every)


def read_list_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(ranker, play_date, listen_count, hits, hit_rate)`` as of the last committed batch."""
    return (
        SnapshotStore(spark, folder)
        .read("hits")
        .selectExpr("*", "hits / listen_count AS hit_rate")
    )


def start_model_staleness(
    listens: DataFrame,
    dictionaries: Dictionaries,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count, per UTC arrival date, the listens whose user or track is missing from a model's dictionaries."""
    received_date = utc_date(col("received_at")).alias("received_date")
    dated_listens = deduplicate_listens(listens).select(
        "user_id", "track_id", received_date
    )
    coverage_table = KeyedTable("coverage", ["received_date"])

    def process_batch(batch: MicroBatch) -> None:
        metrics = with_numeric_ids(
            batch.stored_rows(), dictionaries, "left"
        ).selectExpr(
            "received_date",
            "1 AS listen_count",
            "int(user_num_id IS NULL) AS unknown_user_listens",
            "int(track_num_id IS NULL) AS unknown_track_listens",
            "int(user_num_id IS NOT NULL AND track_num_id IS NOT NULL) AS covered",
        )
        _upsert_sums(batch, coverage_table, metrics)

    return start(dated_listens, folder, process_batch, every)


def read_model_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily counts and ``covered_share``, the share of listens whose user and track are in the model."""
    daily_counts = SnapshotStore(spark, folder).read("coverage")
    return daily_counts.selectExpr(
        "* EXCEPT (covered)", "covered / listen_count AS covered_share"
    )
