"""Queries that retrieve each user's top-k tracks using the saved model."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators import geometry, recommend
from playfactor.operators.index import build_index
from playfactor.plans import evaluate, serve
from playfactor.queries.common_sql import DOT, PLAYED_TRACKS, scored
from playfactor.runtime.files import join
from playfactor.runtime.scratch import Scratch, scratch_path
from playfactor.sources.folder import DataFolder


def exact_top_tracks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each test user's top 500 tracks using exact search."""
    data = DataFolder(spark, data_folder)
    with Scratch(spark) as scratch:
        return recommend.recommend(
            data.model(), data.read("plays_test"), scratch, lasting=True
        )


EXACT_TOP_TRACKS_SQL = f"""
WITH {scored("plays_test")}
SELECT user_id, pos, track_id, score FROM scored WHERE pos <= 500
"""


def recommend_unheard_tracks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each test user's top 500 tracks, excluding those they have already played."""
    data = DataFolder(spark, data_folder)
    users = data.read("plays_test")
    history = data.read("plays_train")
    with Scratch(spark) as scratch:
        return recommend.recommend_unheard(
            data.model(), users, history, scratch, lasting=True
        )


RECOMMEND_UNHEARD_TRACKS_SQL = f"""
WITH {PLAYED_TRACKS},{scored("plays_test")},
unheard AS (SELECT user_id, track_id, id, score FROM scored ANTI JOIN heard USING (user_id, track_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, id)::INT AS pos, track_id, score
FROM unheard QUALIFY pos <= 500
"""


def explain_recommendations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each test user's top 10 unplayed tracks, each with the most similar track in their history."""
    data = DataFolder(spark, data_folder)
    model = data.model()
    users = data.read("plays_test")
    history = data.read("plays_train")
    with Scratch(spark) as scratch:
        recommendations = scratch.table(
            recommend.recommend_unheard(model, users, history, scratch, k=10)
        )
        return scratch.result(recommend.explain(recommendations, history, model.tracks))


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {PLAYED_TRACKS},
recommended AS (FROM ({RECOMMEND_UNHEARD_TRACKS_SQL}) WHERE pos <= 10),
unit AS (
    SELECT track_id, [x / norm FOR x IN vector] AS features
    FROM (SELECT *, features::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm FROM track_factors)
    WHERE norm > 0
),
reasons AS (
    SELECT user_id, pos, u.track_id AS because_of, {DOT} AS similarity
    FROM recommended JOIN unit t USING (track_id)
    JOIN heard USING (user_id) JOIN unit u ON u.track_id = heard.track_id
    QUALIFY row_number() OVER (PARTITION BY user_id, pos ORDER BY similarity DESC, because_of) = 1
)
FROM recommended LEFT JOIN reasons USING (user_id, pos)
"""


def recommend_with_fallback(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return personalized recommendations for test users, falling back to popular tracks for cold-start users."""
    data = DataFolder(spark, data_folder)
    users = data.read("plays_test")
    history = data.read("plays_train")
    with Scratch(spark) as scratch:
        return recommend.recommend_with_fallback(
            data.model(), users, history, scratch, lasting=True
        )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {PLAYED_TRACKS},
everyone AS (SELECT DISTINCT user_id FROM plays_test WHERE user_id IS NOT NULL),
personal AS (
    SELECT user_id FROM everyone JOIN user_factors USING (user_id)
    WHERE list_max(features) > 0 OR list_min(features) < 0
),{scored("personal")},
popular AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, track_id)::INT AS pos, track_id, count(*)::DOUBLE AS score
    FROM heard GROUP BY track_id
)
SELECT user_id, pos, track_id, score, 'model' AS source FROM scored WHERE pos <= 500
UNION ALL SELECT *, 'popular' FROM (FROM everyone EXCEPT FROM personal), popular WHERE pos <= 500
"""


def publish_all_user_lists(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish and return the top 10 tracks for every user in the model, using a search index."""
    return serve.publish_lists(spark, data_folder, scratch_path(spark, "published"))


# Expected output of publish_all_user_lists at 100% recall.
EXACT_TOP_TEN_LISTS_SQL = f"""
WITH {scored("user_factors")}
SELECT user_id, list({{'track_id': track_id, 'rating': score}} ORDER BY pos) AS recommendations
FROM scored WHERE pos <= 10 GROUP BY user_id
"""


def score_holdout_pairs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict a preference score for each test row whose user and track are both in the model."""
    data = DataFolder(spark, data_folder)
    return recommend.score_pairs(
        data.model(), data.read("plays_test").select("user_id", "track_id", "count")
    )


SCORE_HOLDOUT_PAIRS_SQL = f"""
SELECT user_id, track_id, count, {DOT} AS prediction
FROM plays_test JOIN user_factors u USING (user_id) JOIN track_factors t USING (track_id)
"""


def query_user_vectors(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each test user's vector, zero-padded for cosine search, or null if the user is not in the model."""
    data = DataFolder(spark, data_folder)
    return geometry.pad_queries(
        recommend.distinct_users(data.read("plays_test")), data.read("user_factors")
    )


QUERY_USER_VECTORS_SQL = """
SELECT user_id, id AS user_num_id, IF(id IS NULL, NULL, list_append(features::DOUBLE[], 0)) AS query_vector
FROM (SELECT DISTINCT user_id FROM plays_test WHERE user_id IS NOT NULL) LEFT JOIN user_factors USING (user_id)
"""


def augment_track_vectors(spark: SparkSession, data_folder: str) -> DataFrame:
    """Augment track vectors to a common norm so that cosine similarity preserves the dot product ranking."""
    return geometry.augment_tracks(
        DataFolder(spark, data_folder).read("track_factors")
    ).drop("features")


AUGMENT_TRACK_VECTORS_SQL = """
WITH squares AS (SELECT *, list_dot_product(features::DOUBLE[], features::DOUBLE[]) AS square FROM track_factors)
SELECT id, track_id, sqrt(square) AS norm, sqrt(max(square) OVER ()) AS max_norm,
       list_append(features::DOUBLE[], sqrt(max(square) OVER () - square)) AS augmented
FROM squares
"""


def build_search_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build and save the search index, returning each track's ``cell`` and distance to the cell centroid."""
    index = serve.build_search_index(spark, data_folder, scratch_path(spark, "index"))
    return index.postings.selectExpr(
        "cell", "id", "track_id", "features", "sqrt(offset) AS centroid_distance"
    )


def approximate_top_tracks(
    spark: SparkSession, data_folder: str, effort: int | None = None
) -> DataFrame:
    """Retrieve each test user's approximate top 500 from an index, scoring ``effort`` candidate tracks per user."""
    data = DataFolder(spark, data_folder)
    model = data.model()
    index = build_index(model.tracks)
    queries = recommend.user_queries(model, data.read("plays_test"))
    with Scratch(spark) as scratch:
        return scratch.result(
            recommend.recommend_from_index(index, queries, scratch, effort=effort)
        )


def evaluate_fast_search(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report test MAP for approximate and exact search, along with approximate search recall."""
    report = evaluate.evaluate_fast_search(
        spark, data_folder, DataFolder(spark, data_folder).path("plays_test")
    )
    return report.select("users", "exact_map", "approx_map", "recall")


def evaluate_from_exported_truth(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare approximate and exact search using exported test users and their possibly empty ground truth lists."""
    with Scratch(spark) as scratch:
        export_path = scratch.path("exported")
        evaluate.export_search_inputs(
            spark,
            data_folder,
            DataFolder(spark, data_folder).path("plays_test"),
            export_path,
        )
        users_path = join(export_path, "users")
        ground_truth_path = join(export_path, "truth")
        report = evaluate.evaluate_fast_search(
            spark, data_folder, ground_truth_path, users_path=users_path
        )
    return report.select(
        "users", "empty_users", "truth_pairs", "exact_map", "approx_map", "recall"
    )


def search_effort_sweep(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the fraction of the catalog that must be scored to reach 70%, 90%, 99% and 100% recall."""
    report = evaluate.sweep_search_effort(
        spark, data_folder, DataFolder(spark, data_folder).path("plays_test")
    )
    return report.select(
        "target_percent", "recall", "scored_share", "approx_map", "exact_map"
    )
