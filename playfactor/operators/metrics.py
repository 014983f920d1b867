"""Ranking metrics for evaluating recommendations against held-out plays.

The ground truth stays a table of pairs and is never collected in full per user, because it can be
arbitrarily skewed. Scoring collects only each user's hits, which are bounded by the list length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    weekday,
)

from playfactor.functions import ranking
from playfactor.functions.scalars import has_ids, utc_date
from playfactor.model import LIST_LENGTH, Dictionaries, FactorModel
from playfactor.operators.encoding import encode, with_numeric_ids
from playfactor.operators.exact_search import Catalog
from playfactor.operators.skew import skew_safe_join
from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import create_local_dataframe

SUMMARY_SCHEMA = "users bigint, truth_pairs bigint, hits bigint, mean_ap double"

_RECALL_HITS_EXPR = "size(filter(entries.score, score -> score >= bar))"


def truth_pairs(held_out: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return the distinct ``(user_num_id, track_num_id)`` pairs of held-out rows whose ids are both known."""
    return encode(held_out, dictionaries).drop("count").distinct()


def build_ground_truth_lists(
    held_out: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Return ``(user_num_id, label)`` with the sorted numeric track ids of each user's known rows, including duplicates.

    This format is for external tools. Duplicates are shuffled as counts and expanded only at the end.
    """
    pair_counts = (
        encode(held_out, dictionaries).groupBy("user_num_id", "track_num_id").count()
    )
    runs_expr = "sort_array(collect_list(struct(track_num_id, count)))"
    label_expr = f"flatten(transform({runs_expr}, run -> array_repeat(run.track_num_id, int(run.count))))"
    return pair_counts.groupBy("user_num_id").agg(expr(label_expr).alias("label"))


def build_evaluation_queries(model: FactorModel, ground_truth: DataFrame) -> DataFrame:
    """Return ``(user_num_id, features)`` for the model's users that appear in ``ground_truth``."""
    vectors = model.users.selectExpr("id AS user_num_id", "features")
    return vectors.join(ground_truth.select("user_num_id").distinct(), "user_num_id")


def collect_relevant_tracks(
    ground_truth: DataFrame,
    k: int,
    user_col: str = "user_num_id",
    track_col: str = "track_num_id",
) -> DataFrame:
    """Collect the relevant tracks into a ``wanted`` array for each user with at most ``k`` ground-truth pairs."""
    heavy_users = (
        ground_truth.groupBy(user_col).count().filter(col("count") > k).drop("count")
    )
    return (
        skew_safe_join(ground_truth, {user_col: heavy_users}, "left_anti")
        .groupBy(user_col)
        .agg(collect_set(track_col).alias("wanted"))
    )


def with_relevant_tracks(
    queries: DataFrame, ground_truth: DataFrame, k: int
) -> DataFrame:
    """Add each user's relevant tracks as ``wanted``. Users with more than ``k`` pairs get null, meaning any track."""
    return queries.join(collect_relevant_tracks(ground_truth, k), "user_num_id", "left")


def condense_lists(recommendations: DataFrame) -> DataFrame:
    """Replace ``entries`` with only the columns needed for scoring. The queries must come from ``with_relevant_tracks``.

    These are ``places`` (the list length), ``last_score`` and ``found`` (each recommended relevant track with its
    ``pos``). If a ``bar`` score threshold is present, also add ``good``, the number of entries at or above it.
    """
    position_expr = "track -> struct(track AS track_num_id, int(array_position(listed, track)) AS pos)"
    hits_expr = f"listed -> filter(transform(nvl(wanted, listed), {position_expr}), hit -> hit.pos > 0)"
    return recommendations.selectExpr(
        "* EXCEPT (entries, wanted)",
        "size(entries) AS places",
        "try_element_at(entries, -1).score AS last_score",
        f"flatten(transform(array(entries.id), {hits_expr})) AS found",
        *([f"{_RECALL_HITS_EXPR} AS good"] if "bar" in recommendations.columns else []),
    )


def with_score_thresholds(queries: DataFrame, exact: DataFrame) -> DataFrame:
    """Add the last score of each user's ``exact`` list as ``bar``, and its length as ``exact_places``."""
    if "entries" in exact.columns:
        exact = exact.selectExpr(
            "*",
            "size(entries) AS places",
            "try_element_at(entries, -1).score AS last_score",
        )
    return queries.join(
        exact.selectExpr("user_num_id", "places AS exact_places", "last_score AS bar"),
        "user_num_id",
    )


def with_truth_positions(
    ground_truth: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Add ``pos`` to each ground-truth pair: its position in the user's full or condensed list, or null if absent."""
    if "entries" not in recommendations.columns:
        hits = recommendations.select("user_num_id", inline("found"))
        return ground_truth.join(hits, ["user_num_id", "track_num_id"], "left")
    recommended_ids = recommendations.selectExpr("user_num_id", "entries.id AS listed")
    joined = skew_safe_join(
        ground_truth, {"user_num_id": recommended_ids}, "left", broadcast=False
    )
    return joined.withColumn(
        "pos", expr("int(nullif(array_position(listed, track_num_id), 0))")
    ).drop("listed")


def score_positions(ranked_pairs: DataFrame, user_col: str) -> DataFrame:
    """Aggregate ground-truth pairs with ``pos`` into per-user ``truth_size``, hit ``positions`` and ``average_precision``.

    ``user_col`` is the raw or numeric id column. A null in the matching track column means an empty ground truth.
    """
    track_col = "track_id" if user_col == "user_id" else "track_num_id"
    return (
        ranked_pairs.groupBy(user_col)
        .agg(
            count(track_col).alias("truth_size"),
            sort_array(collect_list("pos")).alias("positions"),
        )
        .withColumn(
            "average_precision",
            ranking.average_precision(col("positions"), col("truth_size")),
        )
    )


def compute_user_scores(
    ground_truth: DataFrame, recommendations: DataFrame, user_col: str = "user_num_id"
) -> DataFrame:
    """Score every user in ``ground_truth`` with ``score_positions``. Users without recommendations score 0."""
    return score_positions(
        with_truth_positions(ground_truth, recommendations), user_col
    )


def recommend_for_evaluation(
    model: FactorModel, ground_truth: DataFrame, scratch: Scratch, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the model's exact top ``k`` for the users in ``ground_truth``. Tracks seen in training are not excluded."""
    return Catalog(model.tracks, scratch).top(
        build_evaluation_queries(model, ground_truth), k
    )


def compute_model_scores(
    model: FactorModel, ground_truth: DataFrame, scratch: Scratch, k: int = LIST_LENGTH
) -> DataFrame:
    """Apply ``compute_user_scores`` to the model's exact recommendations."""
    return compute_user_scores(
        ground_truth, recommend_for_evaluation(model, ground_truth, scratch, k)
    )


def summarize(scores: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return one row of ``users``, ``truth_pairs``, ``hits``, ``mean_ap`` (null without users) and ``extra_aggs``."""
    return scores.selectExpr(
        "count(*) AS users",
        "coalesce(sum(truth_size), 0) AS truth_pairs",
        "coalesce(sum(size(positions)), 0) AS hits",
        "avg(average_precision) AS mean_ap",
        *extra_aggs,
    )


def evaluate(
    model: FactorModel,
    ground_truth: DataFrame,
    k: int = LIST_LENGTH,
    user_col: str = "user_num_id",
) -> Row:
    """Eagerly evaluate a model's exact recommendations and return the ``summarize`` row."""
    with Scratch(ground_truth.sparkSession) as scratch:
        return summarize(
            compute_user_scores(
                ground_truth,
                recommend_for_evaluation(model, ground_truth, scratch, k),
                user_col,
            )
        ).first()


def metrics_at_k(scores: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute mean precision, recall, NDCG and truncated average precision at each cutoff ``k``."""
    cutoff_cols = {
        "k": explode(lit(list(cutoffs))),
        "truth_size": greatest("truth_size", lit(1)),
    }
    truncated = scores.withColumns(cutoff_cols).select(
        "k",
        "truth_size",
        ranking.hits_at_k(col("positions"), col("k")).alias("hits"),
        least("truth_size", "k").alias("reachable"),
    )
    means = truncated.groupBy("k").agg(
        count("*").alias("users"),
        expr("avg(size(hits) / k) AS precision_at_k"),
        expr("avg(size(hits) / truth_size) AS recall_at_k"),
        avg(ranking.ndcg(col("hits"), col("reachable"))).alias("ndcg_at_k"),
        avg(ranking.average_precision(col("hits"), col("reachable"))).alias("map_at_k"),
    )
    all_cutoffs = create_local_dataframe(scores.sparkSession, zip(cutoffs), "k int")
    return all_cutoffs.join(means, "k", "left").fillna({"users": 0})


def compute_list_recall(approximate: DataFrame, exact: DataFrame) -> DataFrame:
    """Return one row with ``recall``: approximate entries that reach the last exact score, divided by all exact entries.

    Condensed ``approximate`` lists must come from queries prepared by ``with_score_thresholds``.
    """
    if "entries" in approximate.columns:
        approximate = with_score_thresholds(approximate, exact).withColumn(
            "good", expr(_RECALL_HITS_EXPR)
        )
    return approximate.selectExpr("try_divide(sum(good), sum(exact_places)) AS recall")


def compute_weekly_scores(
    model: FactorModel, listens: DataFrame, scratch: Scratch, k: int = LIST_LENGTH
) -> DataFrame:
    """Evaluate one set of exact recommendations on the distinct pairs played in each UTC week, starting on Monday.

    ``mean_ap`` covers the pairs known to the model. ``overall_map`` covers all active users and all their
    pairs, so it also drops as new users and tracks appear.
    """
    play_date = utc_date(col("played_at"))
    weekly_plays = listens.filter(has_ids() & play_date.isNotNull()).select(
        date_sub(play_date, weekday(play_date)).alias("week_start"),
        "user_id",
        "track_id",
    )
    pairs = scratch.table(
        with_numeric_ids(weekly_plays.distinct(), model.dictionaries, "left").drop(
            "track_id"
        )
    )
    is_known = col("user_num_id").isNotNull() & col("track_num_id").isNotNull()
    per_user = (
        with_truth_positions(
            pairs, recommend_for_evaluation(model, pairs.filter(is_known), scratch, k)
        )
        .groupBy("week_start", "user_id")
        .agg(
            count("*").alias("played"),
            count_if(is_known).alias("known"),
            count("pos").alias("hits"),
            ranking.precision_sum(sort_array(collect_list("pos"))).alias("precisions"),
        )
    )
    return per_user.groupBy("week_start").agg(
        expr("count(*) AS active_users"),
        expr("sum(played) AS played_pairs"),
        expr("count_if(known > 0) AS users"),
        expr("sum(known) AS truth_pairs"),
        expr("sum(hits) AS hits"),
        expr("avg(try_divide(precisions, known)) AS mean_ap"),
        expr("avg(precisions / played) AS overall_map"),
    )
