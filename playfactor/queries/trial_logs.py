"""Queries over the trial log of past hyperparameter tuning runs."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators import trial_logs
from playfactor.sources.folder import DataFolder

# Check for NaN explicitly: Parquet statistics exclude it, and DuckDB skips range filters they appear to satisfy.
_IS_SCORED = "NOT isnan(logged_map) AND logged_map BETWEEN 0 AND 1"

_SCORED = f"scored AS (SELECT DISTINCT * FROM tuning_trials WHERE {_IS_SCORED})"


def best_trial_per_run(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the highest-scoring trial of each tuning run."""
    return trial_logs.get_best_trials(
        DataFolder(spark, data_folder).read("tuning_trials")
    )


BEST_TRIAL_PER_RUN_SQL = f"""
WITH {_SCORED}
SELECT * EXCLUDE (wall_seconds), count(*) OVER (PARTITION BY run_id) AS scored_trials
FROM scored QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_map DESC, trial) = 1
"""


def trial_time_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize the trial count, unscored trials and trial durations of each tuning run."""
    return trial_logs.summarize_trial_times(
        DataFolder(spark, data_folder).read("tuning_trials")
    )


TRIAL_TIME_SUMMARY_SQL = f"""
WITH timed AS (
    SELECT DISTINCT *, IF(isfinite(wall_seconds) AND wall_seconds >= 0, wall_seconds, NULL) AS seconds
    FROM tuning_trials
)
SELECT run_id, count(*) AS trials, count(*) - count(*) FILTER ({_IS_SCORED}) AS unscored_trials,
       count(seconds) AS timed_trials, sum(seconds) AS total_seconds, avg(seconds) AS mean_seconds
FROM timed GROUP BY run_id
"""


def logged_variant_comparison(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each count variant's logged MAP with the raw-count baseline at matching hyperparameters."""
    return trial_logs.compare_count_variants(
        DataFolder(spark, data_folder).read("tuning_trials")
    )


LOGGED_VARIANT_COMPARISON_SQL = f"""
WITH {_SCORED},
means AS (
    SELECT count_variant, model_rank, reg_param, alpha, max_iter, avg(logged_map) AS score
    FROM scored WHERE NOT isnan(reg_param) AND NOT isnan(alpha) GROUP BY ALL
)
SELECT other.count_variant, count(*) AS shared_settings, avg(other.score) AS variant_map,
       avg(plain.score) AS raw_map, variant_map / nullif(raw_map, 0) AS ratio
FROM means other JOIN means plain USING (model_rank, reg_param, alpha, max_iter)
WHERE plain.count_variant = 'raw' AND other.count_variant <> 'raw' GROUP BY other.count_variant
"""


def logged_parameter_effects(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure how rank, regularization and alpha each correlate with the logged MAP."""
    return trial_logs.compute_parameter_effects(
        DataFolder(spark, data_folder).read("tuning_trials")
    )


LOGGED_PARAMETER_EFFECTS_SQL = f"""
WITH {_SCORED}
SELECT count_variant, parameter, count(*) AS trials,
       IF(min(value) < max(value) AND min(logged_map) < max(logged_map), corr(value, logged_map), NULL)
           AS correlation,
       first(value ORDER BY logged_map DESC, run_id, trial) AS best_value, max(value) AS max_value
FROM scored,
     LATERAL (VALUES ('model_rank', model_rank::DOUBLE), ('reg_param', reg_param), ('alpha', alpha))
         parameters(parameter, value)
WHERE count_variant IS NOT NULL AND isfinite(value) GROUP BY count_variant, parameter
"""
