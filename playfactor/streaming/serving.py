"""Streaming queries that update recommendations, user vectors and the search index between training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playfactor.model import LIST_LENGTH, FactorModel
from playfactor.operators.exact_search import Catalog
from playfactor.operators.fold_in import FoldIn
from playfactor.operators.index import add_tracks, build_index
from playfactor.operators.plays import distinct_users
from playfactor.operators.recommend import user_queries
from playfactor.operators.shards import explode_entries
from playfactor.operators.skew import skew_safe_join, filter_new_rows
from playfactor.runtime.scratch import Scratch
from playfactor.sources.editions import SnapshotStore
from playfactor.sources.indexes import current_index, index_tables
from playfactor.sources.upserts import KeyedTable
from playfactor.streaming.counts import deduplicate_listens
from playfactor.streaming.runner import MicroBatch, start

_PLAYS = KeyedTable("plays", ["user_id", "track_id"])
_VECTORS = KeyedTable("vectors", ["user_id"], "max_by({}, batch)")


def start_recommendations(
    requests: DataFrame,
    model: FactorModel,
    folder: str,
    k: int = LIST_LENGTH,
    every: str | None = None,
) -> StreamingQuery:
    """Store the exact top ``k`` tracks for each known user the first time they appear in ``requests``.

    The catalog is built once, and its broadcast is kept for the lifetime of the stream.
    """
    catalog = Catalog(model.tracks, Scratch(requests.sparkSession), ["track_id"])

    def process_batch(batch: MicroBatch) -> None:
        recommendations = catalog.within(batch.scratch).top(
            user_queries(model, batch.stored_rows()), k
        )
        batch.commit(append={"answers": explode_entries(recommendations).drop("id")})

    return start(distinct_users(requests), folder, process_batch, every=every)


def read_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(user_id, pos, track_id, score)`` as of the last committed batch."""
    return SnapshotStore(spark, folder).read("answers")


def start_user_vectors(
    listens: DataFrame,
    tracks: DataFrame,
    folder: str,
    reg_param: float = 0.1,
    alpha: float = 1.0,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one vector per user by folding in their full listen history against fixed track vectors.

    The tracks are prepared once. Each batch solves only for the users it contains and reads only their partitions.
    """
    fold_in = FoldIn("user_id", tracks, Scratch(listens.sparkSession), reg_param, alpha)

    def process_batch(batch: MicroBatch) -> None:
        delta = batch.scratch.table(batch.rows.groupBy("user_id", "track_id").count())
        history = skew_safe_join(
            _PLAYS.touched_by(batch.tables, delta),
            {"user_id": distinct_users(delta)},
            "left_semi",
        )
        vectors = fold_in.solve(
            _PLAYS.combined(history.unionByName(delta)), batch.scratch
        ).selectExpr(
            "user_id",
            "positive_rows AS tracks",
            "features",
            f"{batch.number}L AS batch",
        )
        changes = _PLAYS.upsert(batch.tables, delta) | _VECTORS.upsert(
            batch.tables, batch.scratch.table(vectors)
        )
        batch.commit(rewrite=changes)

    return start(deduplicate_listens(listens), folder, process_batch, every)


def read_user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(user_id, tracks, features)`` as of the last committed batch."""
    return SnapshotStore(spark, folder).read("vectors").drop("batch")


def start_index_updates(
    tracks: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Add incoming ``(id, features, track_id)`` rows to the search index in ``folder``, deduplicated by id.

    The folder may be empty or hold an index built by a batch job; read it with ``load_index``.
    Postings are append-only; see ``add_tracks``.
    """

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.stored_rows()
        if "postings" in batch.tables:
            index = current_index(batch.tables)
            # Parquet min/max statistics prune files outside the batch's id range, which includes most older files.
            existing = index.postings.filter(
                col("id").between(*incoming.agg(F.min("id"), F.max("id")).first())
            )
            update = add_tracks(
                index,
                batch.scratch.table(filter_new_rows(incoming, existing, "id")),
                batch.scratch,
            )
        else:
            update = build_index(incoming)
        cells, postings = index_tables(*update)
        batch.commit(replace={"cells": cells}, append={"postings": postings})

    return start(tracks.dropDuplicates(["id"]), folder, process_batch, every=every)
