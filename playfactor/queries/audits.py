"""Profiling and data quality checks for the play tables, including rows dropped downstream."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators import audits, popularity
from playfactor.plans import prepare
from playfactor.queries.common_sql import HAS_IDS, SPLITS
from playfactor.runtime.scratch import scratch_path
from playfactor.sources.folder import DataFolder


def validate_splits(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the invalid rows from all three splits, each with its rejection reason."""
    paths = DataFolder(spark, data_folder).split_paths()
    return prepare.validate_splits(spark, *paths, scratch_path(spark, "validated"))


VALIDATE_SPLITS_SQL = f"""
WITH {SPLITS}
SELECT *, CASE WHEN coalesce(trim(user_id, ' '), '') = '' THEN 'no_user'
               WHEN coalesce(trim(track_id, ' '), '') = '' THEN 'no_track'
               WHEN count IS NULL THEN 'no_count'
               WHEN count < 0 THEN 'negative_count' END AS reason
FROM splits WHERE reason IS NOT NULL
"""


def profile_splits(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile the size, sparsity and skew of each split."""
    return audits.profile(DataFolder(spark, data_folder).splits().named())


PROFILE_SPLITS_SQL = f"""
WITH {SPLITS},
complete AS (
    SELECT *, count(*) OVER (PARTITION BY split, user_id) AS user_rows,
           count(*) OVER (PARTITION BY split, track_id) AS track_rows
    FROM splits WHERE {HAS_IDS} AND count IS NOT NULL
)
SELECT split, (SELECT count(*) FROM splits WHERE split = names.split) AS row_count,
       count(user_id) AS complete_rows, count(DISTINCT user_id) AS users, count(DISTINCT track_id) AS tracks,
       count(DISTINCT (user_id, track_id)) FILTER (user_id IS NOT NULL) AS pairs,
       coalesce(sum(count), 0)::BIGINT AS plays, pairs / nullif(users * tracks, 0) AS density,
       coalesce(max(user_rows), 0) AS max_user_rows, coalesce(max(track_rows), 0) AS max_track_rows
FROM (VALUES ('train'), ('validation'), ('test')) names(split) LEFT JOIN complete USING (split)
GROUP BY names.split
"""


def check_holdout_splits(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check that each held-out user has training history, one holdout split and no tracks leaked into training."""
    return audits.check_holdout(*DataFolder(spark, data_folder).splits())


CHECK_HOLDOUT_SPLITS_SQL = f"""
WITH {SPLITS},
pairs AS (SELECT DISTINCT split, user_id, track_id FROM splits WHERE {HAS_IDS}),
train AS (SELECT user_id, track_id FROM pairs WHERE split = 'train'),
histories AS (SELECT user_id, count(*) AS history FROM train GROUP BY user_id)
SELECT user_id, bool_or(split = 'validation') AS in_validation, bool_or(split = 'test') AS in_test,
       coalesce(max(history), 0) AS train_tracks,
       count(DISTINCT pairs.track_id) AS held_out_tracks, count(DISTINCT leaks.track_id) AS leaked_tracks,
       in_validation <> in_test AND train_tracks > 0 AND leaked_tracks = 0 AS is_sound
FROM pairs LEFT JOIN train leaks USING (user_id, track_id) LEFT JOIN histories USING (user_id)
WHERE split <> 'train' GROUP BY user_id
"""


def encoding_loss_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the rows kept or dropped by ID encoding, by split and reason."""
    splits = DataFolder(spark, data_folder).splits()
    return audits.count_encoding_outcomes(splits.train, splits.held_out())


ENCODING_LOSS_REPORT_SQL = f"""
WITH {SPLITS},
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM plays_train WHERE user_id IS NOT NULL) AS known_user,
           track_id IN (SELECT track_id FROM plays_train WHERE {HAS_IDS}) AS known_track
    FROM splits
)
SELECT split,
       CASE WHEN NOT ({HAS_IDS}) THEN 'null_id' WHEN NOT (known_user OR known_track) THEN 'unknown_both'
            WHEN NOT known_user THEN 'unknown_user' WHEN NOT known_track THEN 'unknown_track'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM marked GROUP BY split, outcome
"""


def count_variant_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure the signal each count variant removes, including users and tracks left with zero weight."""
    return audits.measure_variant_impact(
        DataFolder(spark, data_folder).read("plays_train")
    )


COUNT_VARIANT_IMPACT_SQL = f"""
WITH variants(variant, threshold) AS (
    VALUES ('raw', 0), ('drop1', 1), ('drop2', 2), ('drop3', 3), ('log2', NULL), ('log2_int', NULL)
),
reshaped AS (
    SELECT variant, user_id, track_id,
           CASE variant WHEN 'log2' THEN log2(count) WHEN 'log2_int' THEN floor(log2(count))
                ELSE IF(count <= threshold, 0, count) END AS value
    FROM variants LEFT JOIN plays_train ON {HAS_IDS} AND count >= 1
)
SELECT variant, count(*) FILTER (value = 0) AS zero_rows, count(*) FILTER (value > 0) AS positive_rows,
       coalesce(sum(value), 0) AS total_weight,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (value > 0) AS silent_users,
       count(DISTINCT track_id) - count(DISTINCT track_id) FILTER (value > 0) AS silent_tracks
FROM reshaped GROUP BY variant
"""


def approx_count_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate quantiles of play counts, user history lengths and track frequencies to help choose thresholds."""
    return audits.count_quantiles(DataFolder(spark, data_folder).read("plays_train"))


def approx_track_listeners(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate distinct listeners per track across the training table and new listen events."""
    data = DataFolder(spark, data_folder)
    return popularity.approximate_listeners(
        data.read("plays_train"), data.read("listens")
    )
