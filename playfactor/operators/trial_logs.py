"""Analysis of hyperparameter search logs. Duplicate log rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from playfactor.functions.scalars import is_finite

PARAMETERS = ["model_rank", "reg_param", "alpha"]
HYPERPARAMETER_COLUMNS = [*PARAMETERS, "max_iter"]


def _is_scored() -> Column:
    """Check that a trial has a score in [0, 1]. This excludes NaN, which Spark orders above 1."""
    return coalesce(col("logged_map").between(0, 1), lit(False))


def _filter_scored_trials(trials: DataFrame) -> DataFrame:
    return trials.filter(_is_scored()).drop("wall_seconds").distinct()


def get_best_trials(trials: DataFrame) -> DataFrame:
    """Return each run's highest-scoring trial and ``scored_trials`` count. Ties go to the earliest trial."""
    best_trial = min_by(
        struct("trial", "count_variant", *HYPERPARAMETER_COLUMNS, "logged_map"),
        expr("struct(0 - logged_map, trial)"),
    )
    return (
        _filter_scored_trials(trials)
        .groupBy("run_id")
        .agg(best_trial.alias("winner"), count("*").alias("scored_trials"))
        .select("run_id", "winner.*", "scored_trials")
    )


def summarize_trial_times(trials: DataFrame) -> DataFrame:
    """Return total, unscored and timed trial counts per run, with the sum and mean of valid durations."""
    wall_seconds = col("wall_seconds")
    valid_seconds = when(is_finite(wall_seconds) & (wall_seconds >= 0), wall_seconds)
    return (
        trials.select("run_id", "trial", "logged_map", "wall_seconds")
        .distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("trials"),
            count_if(~_is_scored()).alias("unscored_trials"),
            count(valid_seconds).alias("timed_trials"),
            F.sum(valid_seconds).alias("total_seconds"),
            avg(valid_seconds).alias("mean_seconds"),
        )
    )


def compare_count_variants(trials: DataFrame) -> DataFrame:
    """Compare each count variant's MAP to the raw-count baseline, using only hyperparameters tried with both."""
    mean_scores = (
        _filter_scored_trials(trials)
        .dropna(subset=["count_variant", *HYPERPARAMETER_COLUMNS])
        .groupBy("count_variant", *HYPERPARAMETER_COLUMNS)
        .agg(avg("logged_map").alias("score"))
    )
    baseline_scores = mean_scores.filter("count_variant = 'raw'").selectExpr(
        *HYPERPARAMETER_COLUMNS, "score AS raw_score"
    )
    return (
        mean_scores.filter("count_variant != 'raw'")
        .join(baseline_scores, HYPERPARAMETER_COLUMNS)
        .groupBy("count_variant")
        .agg(
            count("*").alias("shared_settings"),
            avg("score").alias("variant_map"),
            avg("raw_score").alias("raw_map"),
        )
        .withColumn("ratio", try_divide("variant_map", "raw_map"))
    )


def compute_parameter_effects(trials: DataFrame) -> DataFrame:
    """Compute each hyperparameter's score correlation, best value and maximum value per count variant.

    A best value equal to the maximum suggests that the search range should be extended.
    """
    has_variance = "min(value) < max(value) AND min(logged_map) < max(logged_map)"
    pearson_corr = "try_divide(covar_pop(value, logged_map), stddev_pop(value) * stddev_pop(logged_map))"
    return (
        _filter_scored_trials(trials)
        .dropna(subset="count_variant")
        .withColumn("model_rank", col("model_rank").cast("double"))
        .unpivot(
            ["run_id", "trial", "count_variant", "logged_map"],
            PARAMETERS,
            "parameter",
            "value",
        )
        .filter(is_finite(col("value")))
        .groupBy("count_variant", "parameter")
        .agg(
            count("*").alias("trials"),
            expr(f"IF({has_variance}, {pearson_corr}, NULL) AS correlation"),
            expr("min_by(value, struct(0 - logged_map, run_id, trial)) AS best_value"),
            F.max("value").alias("max_value"),
        )
    )
