"""Queries that run each streaming job over all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators import recommend
from playfactor.queries.common_sql import HAS_IDS, scored
from playfactor.runtime.scratch import Scratch, scratch_path
from playfactor.sources.folder import DataFolder
from playfactor.streaming import jobs

_DISTINCT_LISTENS = f"""
once AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(played_at))::DATE AS play_date,
           make_timestamp(epoch_us(received_at))::DATE AS received_date
    FROM listens WHERE {HAS_IDS}
)"""


def stream_listen_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate the stream of listen events into the play counts used for training."""
    listens_path = DataFolder(spark, data_folder).path("listens")
    return jobs.count_listens(spark, listens_path, scratch_path(spark, "listen-counts"))


STREAM_LISTEN_COUNTS_SQL = f"""
WITH {_DISTINCT_LISTENS}
SELECT user_id, count(*) AS count, track_id, max(played_at) AS last_played_at FROM once GROUP BY ALL
"""


def stream_encode_plays(spark: SparkSession, data_folder: str) -> DataFrame:
    """Encode incoming training rows with the model's numeric ids, returning both encoded and rejected rows."""
    plays_path = DataFolder(spark, data_folder).path("plays_train")
    plays_df = jobs.encode_plays(
        spark, plays_path, data_folder, scratch_path(spark, "encoded-plays")
    )
    return plays_df.select(
        "user_id", "track_id", "count", "user_num_id", "track_num_id", "status"
    )


STREAM_ENCODE_PLAYS_SQL = f"""
SELECT user_id, track_id, count, u.id AS user_num_id, t.id AS track_num_id,
       CASE WHEN NOT ({HAS_IDS}) THEN 'null_id' WHEN u.id IS NULL THEN 'unknown_user'
            WHEN t.id IS NULL THEN 'unknown_track' ELSE 'encoded' END AS status
FROM plays_train LEFT JOIN user_factors u USING (user_id) LEFT JOIN track_factors t USING (track_id)
"""


def stream_daily_top_tracks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each day's top 500 tracks by distinct listeners, as an up-to-date fallback for cold-start users."""
    listens_path = DataFolder(spark, data_folder).path("listens")
    return jobs.rank_daily_tracks(spark, listens_path, scratch_path(spark, "daily-top"))


STREAM_DAILY_TOP_TRACKS_SQL = f"""
WITH {_DISTINCT_LISTENS}
SELECT play_date,
       row_number() OVER (PARTITION BY play_date ORDER BY count(DISTINCT user_id) DESC, track_id)::INT AS pos,
       track_id, count(DISTINCT user_id) AS listeners
FROM once WHERE epoch_us(received_at) - epoch_us(played_at) <= 86400000000
GROUP BY play_date, track_id QUALIFY pos <= 500
"""


def stream_list_hit_rate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each ranker's daily hit rate: the share of listens whose track it recommended to that user."""
    data = DataFolder(spark, data_folder)
    return jobs.watch_hit_rate(
        spark,
        data.path("listens"),
        data.path("ranked_lists"),
        scratch_path(spark, "hits"),
    )


STREAM_LIST_HIT_RATE_SQL = f"""
WITH {_DISTINCT_LISTENS}
SELECT ranker, play_date, count(*) AS listen_count,
       count(*) FILTER (list_contains([entry.track_id FOR entry IN recommendations], track_id)) AS hits,
       hits / listen_count AS hit_rate
FROM once JOIN ranked_lists USING (user_id) WHERE played_at IS NOT NULL GROUP BY ranker, play_date
"""


def stream_model_staleness(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the daily share of listens whose user and track are in the model, to decide when to retrain."""
    listens_path = DataFolder(spark, data_folder).path("listens")
    return jobs.watch_staleness(
        spark, listens_path, data_folder, scratch_path(spark, "staleness")
    )


STREAM_MODEL_STALENESS_SQL = f"""
WITH {_DISTINCT_LISTENS}
SELECT received_date, count(*) AS listen_count, count(*) - count(u.id) AS unknown_user_listens,
       count(*) - count(t.id) AS unknown_track_listens,
       count(*) FILTER (u.id IS NOT NULL AND t.id IS NOT NULL) / count(*) AS covered_share
FROM once LEFT JOIN user_factors u USING (user_id) LEFT JOIN track_factors t USING (track_id)
GROUP BY received_date
"""


def stream_recommend_users(spark: SparkSession, data_folder: str) -> DataFrame:
    """Recommend the top 500 tracks for each validation user, deduplicating repeated requests."""
    requests_path = DataFolder(spark, data_folder).path("plays_validation")
    return jobs.answer_users(
        spark, requests_path, data_folder, scratch_path(spark, "answers")
    )


STREAM_RECOMMEND_USERS_SQL = f"""
WITH {scored("plays_validation")}
SELECT user_id, pos, track_id, score FROM scored WHERE pos <= 500
"""


def stream_user_vectors(spark: SparkSession, data_folder: str) -> DataFrame:
    """Incrementally update each user's vector from the listen stream, using the model's track vectors."""
    listens_path = DataFolder(spark, data_folder).path("listens")
    return jobs.update_user_vectors(
        spark, listens_path, data_folder, scratch_path(spark, "user-vectors")
    )


def stream_index_updates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream the track vectors into an index, then query it for each validation user's top 500 tracks."""
    data = DataFolder(spark, data_folder)
    index = jobs.update_index(
        spark, data.path("track_factors"), scratch_path(spark, "index")
    )
    queries = recommend.user_queries(data.model(), data.read("plays_validation"))
    with Scratch(spark) as scratch:
        return scratch.result(
            recommend.recommend_from_index(index, queries, scratch).drop("distance")
        )
