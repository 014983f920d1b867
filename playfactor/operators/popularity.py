"""Popularity-based recommendations, used as a fallback and as an evaluation baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from playfactor.functions.scalars import has_ids
from playfactor.model import LIST_LENGTH
from playfactor.operators.metrics import score_positions
from playfactor.operators.plays import distinct_pairs, heard, filter_trainable
from playfactor.operators.shards import explode_entries
from playfactor.operators.skew import skew_safe_join

# 2^13 HyperLogLog registers give a standard error of about 1%, and small sets are counted almost exactly.
_SKETCH_BITS = 13


def build_popularity_list(
    listener_counts: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row whose ``entries`` are the top ``k`` tracks by ``listeners``, with ties in code point order of id."""
    top_tracks = listener_counts.orderBy(desc("listeners"), "track_id").limit(k)
    sorted_expr = "sort_array(collect_list(struct(-listeners AS fewer, track_id)))"
    return top_tracks.selectExpr(
        f"transform({sorted_expr}, e -> struct(e.track_id, double(-e.fewer) AS score)) AS entries"
    )


def count_trainable_listeners(train: DataFrame) -> DataFrame:
    """Return ``(track_id, listeners)`` for every trainable track, even if all its counts are 0."""
    pairs = (
        filter_trainable(train)
        .groupBy("track_id", "user_id")
        .agg(expr("max(count) > 0 AS played"))
    )
    return pairs.groupBy("track_id").agg(count_if("played").alias("listeners"))


def compute_baseline_scores(
    held_out: DataFrame,
    users: DataFrame,
    listener_counts: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute per-user scores when every user is recommended the output of ``build_popularity_list``.

    As in model evaluation, the ground truth is restricted to the known ``users`` and the tracks in ``listener_counts``.
    """
    known_ids = {"user_id": users, "track_id": listener_counts.select("track_id")}
    ground_truth = skew_safe_join(distinct_pairs(held_out), known_ids, "left_semi")
    ranked_tracks = explode_entries(build_popularity_list(listener_counts, k))
    return score_positions(
        ground_truth.join(broadcast(ranked_tracks), "track_id", "left"), "user_id"
    )


def approximate_listeners(plays: DataFrame, listens: DataFrame) -> DataFrame:
    """Estimate each track's distinct ``listeners`` across stored play counts and listen events.

    Only one sketch per track and partition is shuffled. Ids are hashed first because the sketch
    would skip the empty string, which is a valid id.
    """
    pairs = (
        heard(plays)
        .select("user_id", "track_id")
        .union(listens.filter(has_ids()).select("user_id", "track_id"))
    )
    sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    return pairs.groupBy("track_id").agg(hll_sketch_estimate(sketch).alias("listeners"))
