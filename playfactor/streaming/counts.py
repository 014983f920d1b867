"""Streaming queries that keep training input up to date: play counts, encoded plays and daily top tracks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, unix_micros
from pyspark.sql.streaming import StreamingQuery

from playfactor.functions.scalars import MICROS_PER_DAY, has_ids, utc_date
from playfactor.model import LIST_LENGTH, Dictionaries
from playfactor.operators.encoding import encode_with_status
from playfactor.sources.editions import SnapshotStore
from playfactor.sources.upserts import KeyedTable
from playfactor.streaming.runner import MicroBatch, start


def deduplicate_listens(listens: DataFrame) -> DataFrame:
    """Drop listens missing a user or track id and deduplicate by ``listen_id``, however late duplicates arrive."""
    return listens.filter(has_ids()).dropDuplicates(["listen_id"])


def start_listen_counts(
    listens: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the play count and last play time of each user-track pair into the ``counts`` table."""
    counts = (
        deduplicate_listens(listens)
        .groupBy("user_id", "track_id")
        .agg(count("*").alias("count"), F.max("played_at").alias("last_played_at"))
    )
    # Counts and timestamps never decrease, so the maximum per key is the latest value.
    counts_table = KeyedTable("counts", ["user_id", "track_id"], "max({})")

    def process_batch(batch: MicroBatch) -> None:
        batch.commit(rewrite=counts_table.upsert(batch.tables, batch.stored_rows()))

    return start(counts, folder, process_batch, every)


def read_listen_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(user_id, count, track_id, last_played_at)`` as of the last committed batch."""
    return (
        SnapshotStore(spark, folder)
        .read("counts")
        .select("user_id", "count", "track_id", "last_played_at")
    )


def start_encoding(
    plays: DataFrame, dictionaries: Dictionaries, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append incoming plays to the ``encoded`` table, or to ``quarantine`` if an id is null or unknown."""

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.scratch.cache(encode_with_status(batch.rows, dictionaries))
        is_encoded = col("status") == "encoded"
        batch.commit(
            append={
                "encoded": rows.filter(is_encoded),
                "quarantine": rows.filter(~is_encoded),
            }
        )

    return start(plays, folder, process_batch, every=every)


def read_encoded(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the encoded and the quarantined plays as of the last committed batch."""
    store = SnapshotStore(spark, folder)
    return store.read("encoded"), store.read("quarantine")


def start_daily_top_tracks(
    listens: DataFrame, folder: str, k: int = LIST_LENGTH, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of the top ``k`` tracks per UTC day, ranked by distinct listeners.

    Listens that arrive more than a day late are dropped. Lateness is ``received_at - played_at`` rather
    than a watermark, so arrival order does not matter. Listener counts never decrease, so a track can
    enter the top ``k`` only in a batch that updates its count: re-ranking the stored lists with the
    updates is sufficient. Each batch rewrites only the affected days.
    """
    delay_micros = unix_micros("received_at") - unix_micros("played_at")
    on_time = listens.filter(has_ids() & (delay_micros <= MICROS_PER_DAY))
    listeners = on_time.select(
        utc_date(col("played_at")).alias("play_date"), "track_id", "user_id"
    ).distinct()
    counts = listeners.groupBy("play_date", "track_id").agg(
        count("*").alias("listeners")
    )
    top_tracks = KeyedTable("lists", ["play_date", "track_id"], "max({})")

    def process_batch(batch: MicroBatch) -> None:
        updates = batch.stored_rows()
        candidates = top_tracks.combined(
            top_tracks.touched_by(batch.tables, updates)
            .drop("pos")
            .unionByName(updates)
        )
        pos = row_number().over(
            Window.partitionBy("play_date").orderBy(desc("listeners"), "track_id")
        )
        ranked = candidates.withColumn("pos", pos).filter(col("pos") <= k)
        batch.commit(rewrite={"lists": top_tracks.by_part(batch.tables, ranked)})

    return start(counts, folder, process_batch, every=every)


def read_daily_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(play_date, pos, track_id, listeners)`` as of the last committed batch."""
    return (
        SnapshotStore(spark, folder)
        .read("lists")
        .select("play_date", "pos", "track_id", "listeners")
    )
