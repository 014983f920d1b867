"""Data quality checks and profiling for the raw play tables, to run before training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from playfactor.functions.counts import VARIANTS
from playfactor.functions.scalars import has_ids, is_blank
from playfactor.operators.plays import heard, union_with_label
from playfactor.operators.sampling import held_out_users
from playfactor.operators.skew import skew_safe_join
from playfactor.runtime.session import create_local_dataframe

PERCENTS = (10, 25, 50, 75, 90, 99)


def rejection_reason() -> Column:
    """Return the reason a play row is invalid, or null if it is valid."""
    return (
        when(is_blank(col("user_id")), "no_user")
        .when(is_blank(col("track_id")), "no_track")
        .when(isnull("count"), "no_count")
        .when(col("count") < 0, "negative_count")
    )


def _explode_sides(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot the user and track ids into ``(side, label)`` rows, so that one shuffle aggregates both."""
    return df.selectExpr(
        *keep_cols, "stack(2, 'user', user_id, 'track', track_id) AS (side, label)"
    )


def profile(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Compute size, sparsity and skew metrics for each split. Only ``row_count`` includes rows with nulls.

    Incomplete rows are nulled out instead of dropped, so that one pass counts both complete and incomplete rows.
    """
    is_complete = has_ids() & col("count").isNotNull()
    pair_stats = (
        union_with_label(splits, "split")
        .withColumns(
            {
                name: when(is_complete, col(name))
                for name in ("user_id", "track_id", "count")
            }
        )
        .groupBy("split", "user_id", "track_id")
        .agg(count("*").alias("rows"), F.sum("count").alias("plays"))
    )
    id_stats = (
        _explode_sides(pair_stats, "split", "rows", "plays")
        .groupBy("split", "side", "label")
        .agg(
            count("*").alias("pairs"),
            F.sum("rows").alias("rows"),
            F.sum("plays").alias("plays"),
        )
    )
    user_filter = "FILTER (WHERE side = 'user' AND label IS NOT NULL)"
    track_filter = "FILTER (WHERE side = 'track' AND label IS NOT NULL)"
    metrics = {
        "row_count": "sum(rows) FILTER (WHERE side = 'user')",
        "complete_rows": f"sum(rows) {user_filter}",
        "users": f"count(*) {user_filter}",
        "tracks": f"count(*) {track_filter}",
        "pairs": f"sum(pairs) {user_filter}",
        "plays": f"sum(plays) {user_filter}",
        "density": f"try_divide(sum(pairs) {user_filter}, double(count(*) {user_filter}) * count(*) {track_filter})",
        "max_user_rows": f"max(rows) {user_filter}",
        "max_track_rows": f"max(rows) {track_filter}",
    }
    split_stats = id_stats.groupBy("split").agg(
        *(F.expr(expr).alias(name) for name, expr in metrics.items())
    )
    all_splits = create_local_dataframe(
        pair_stats.sparkSession, zip(splits), "split string"
    )
    return all_splits.join(split_stats, "split", "left").fillna(
        0, [name for name in metrics if name != "density"]
    )


def check_holdout(
    train: DataFrame, validation: DataFrame, test: DataFrame
) -> DataFrame:
    """Validate the split for each held-out user, returning ``is_sound`` and the counts it is based on.

    A user passes if they appear in exactly one held-out table and have a training history with no leaked tracks.
    """
    train, validation, test = (
        df.select("user_id", "track_id").dropna() for df in (train, validation, test)
    )
    histories = skew_safe_join(
        train, {"user_id": held_out_users(validation, test)}, "left_semi"
    )
    splits = {"train": histories, "validation": validation, "test": test}
    return (
        union_with_label(splits, "split")
        .groupBy("user_id", "track_id")
        .agg(*(bool_or(col("split") == split).alias(f"in_{split}") for split in splits))
        .groupBy("user_id")
        .agg(
            F.expr("bool_or(in_validation) AS in_validation"),
            F.expr("bool_or(in_test) AS in_test"),
            F.expr("count_if(in_train) AS train_tracks"),
            F.expr("count_if(in_validation OR in_test) AS held_out_tracks"),
            F.expr(
                "count_if(in_train AND (in_validation OR in_test)) AS leaked_tracks"
            ),
        )
        .withColumn(
            "is_sound",
            F.expr(
                "in_validation != in_test AND train_tracks > 0 AND leaked_tracks = 0"
            ),
        )
    )


def count_encoding_outcomes(
    train: DataFrame, held_out: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows kept or dropped when encoding with the ``train`` dictionaries, by split and ``outcome``."""
    known_ids = {
        "user_id": train.selectExpr("user_id", "true AS known_user").distinct(),
        "track_id": train.filter(has_ids())
        .selectExpr("track_id", "true AS known_track")
        .distinct(),
    }
    flagged_splits = {
        name: skew_safe_join(df, known_ids, "left") for name, df in held_out.items()
    }
    # Training ids are known by definition, so the largest table can skip both joins.
    flagged_splits["train"] = train.selectExpr(
        "*", "true AS known_user", "true AS known_track"
    )
    outcome = (
        when(~has_ids(), "null_id")
        .when(isnull("known_user") & isnull("known_track"), "unknown_both")
        .when(isnull("known_user"), "unknown_user")
        .when(isnull("known_track"), "unknown_track")
        .otherwise("kept")
    )
    return (
        union_with_label(flagged_splits, "split")
        .groupBy("split", outcome.alias("outcome"))
        .agg(count("*").alias("row_count"), count_distinct("user_id").alias("users"))
        .withColumn(
            "share",
            col("row_count") / F.sum("row_count").over(Window.partitionBy("split")),
        )
    )


def measure_variant_impact(plays: DataFrame) -> DataFrame:
    """For each count variant, report the remaining rows and weight, and the users and tracks that are zeroed out.

    Every variant is monotonic, so a user is zeroed out if and only if their maximum count maps to
    zero. The variants are therefore applied to a histogram of counts instead of to every row.
    """
    plays = heard(plays)
    max_counts = (
        _explode_sides(plays, "count")
        .groupBy("side", "label")
        .agg(F.max("count").alias("count"))
    )
    histogram = (
        max_counts.drop("label")
        .unionByName(plays.selectExpr("'row' AS side", "count"))
        .groupBy("side", "count")
        .agg(count("*").alias("cases"))
    )
    variant_structs = [
        struct(
            lit(name).alias("variant"),
            transform(col("count")).cast("double").alias("value"),
        )
        for name, transform in VARIANTS.items()
    ]
    impact = (
        histogram.select("side", "cases", inline(array(*variant_structs)))
        .groupBy("variant")
        .agg(
            F.expr("sum(cases) FILTER (WHERE side = 'row' AND value = 0) AS zero_rows"),
            F.expr(
                "sum(cases) FILTER (WHERE side = 'row' AND value > 0) AS positive_rows"
            ),
            F.expr("sum(cases * value) FILTER (WHERE side = 'row') AS total_weight"),
            F.expr(
                "sum(cases) FILTER (WHERE side = 'user' AND value = 0) AS silent_users"
            ),
            F.expr(
                "sum(cases) FILTER (WHERE side = 'track' AND value = 0) AS silent_tracks"
            ),
        )
    )
    all_variants = create_local_dataframe(
        plays.sparkSession, zip(VARIANTS), "variant string"
    )
    return all_variants.join(impact, "variant", "left").fillna(0)


def count_quantiles(plays: DataFrame, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Approximate quantiles of play count, rows per user and rows per track, with a rank error of at most 0.01%."""
    plays = heard(plays)
    sizes = (
        _explode_sides(plays)
        .groupBy("side", "label")
        .count()
        .selectExpr("side || '_rows' AS measure", "count")
    )
    return (
        sizes.unionByName(plays.selectExpr("'play_count' AS measure", "count"))
        .groupBy("measure")
        .agg(
            percentile_approx(
                "count", [percent / 100 for percent in percents], 10_000
            ).alias("estimate")
        )
        .withColumn("percent", lit(list(percents)))
        .select("measure", inline(arrays_zip("percent", "estimate")))
    )
