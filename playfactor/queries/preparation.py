"""Data preparation queries that transform raw splits into training inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playfactor.functions.counts import log2_floor
from playfactor.operators import encoding, sampling
from playfactor.operators.plays import union_with_label
from playfactor.operators.skew import find_hot_users, partition_by_user
from playfactor.plans import prepare
from playfactor.queries.common_sql import HAS_IDS, HELD_OUT_USERS, SPLITS
from playfactor.runtime.scratch import scratch_path
from playfactor.sources.folder import DataFolder
from playfactor.sources.tables import write_table

_HASH = "('0x' || md5(concat_ws(':', 1, {}))[:8])::BIGINT"

_SAMPLED = f"{_HASH.format('user_id, track_id, count')} % 10000 < 500"

_ID_DICTIONARY_CTES = f"""
users AS (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id)::INT - 1 AS user_num_id,
           count(*) AS row_count
    FROM kept WHERE user_id IS NOT NULL GROUP BY user_id
),
tracks AS (
    SELECT track_id, row_number() OVER (ORDER BY count(*) DESC, track_id)::INT - 1 AS track_num_id,
           count(*) AS row_count
    FROM kept WHERE {HAS_IDS} GROUP BY track_id
)"""

_COUNT_VARIANTS = """
LATERAL (VALUES ('drop1', IF(count <= 1, 0, count)::DOUBLE),
                ('drop2', IF(count <= 2, 0, count)),
                ('drop3', IF(count <= 3, 0, count)),
                ('log2', log2(IF(count > 0, count, NULL)))) variants(variant, value)"""


def make_holdout_splits(spark: SparkSession, data_folder: str) -> DataFrame:
    """Split the training table into train, validation and test sets, treating it as a new play table."""
    train_path = DataFolder(spark, data_folder).path("plays_train")
    return union_with_label(
        prepare.make_splits(spark, train_path, scratch_path(spark, "splits")).named(),
        "split",
    )


MAKE_HOLDOUT_SPLITS_SQL = f"""
WITH hashed AS (
    SELECT *, {_HASH.format("user_id")} % 10000 AS lot,
           IF({HAS_IDS}, {_HASH.format("user_id, track_id")}, NULL) AS pair_hash
    FROM plays_train
)
SELECT IF(lot < 1600 AND 2 * pair_hash > min(pair_hash) OVER history + max(pair_hash) OVER history,
          IF(lot < 400, 'validation', 'test'), 'train') AS split,
       user_id, count, track_id
FROM hashed WINDOW history AS (PARTITION BY user_id)
"""


def held_out_histories(spark: SparkSession, data_folder: str) -> DataFrame:
    """Select the training rows of all held-out users with Spark SQL over the named splits.

    Users are not deduplicated: an aggregate below the join would prevent Spark's skew join optimization.
    """
    statement = """
        SELECT user_id, count, track_id
        FROM train LEFT SEMI JOIN (SELECT user_id FROM val UNION ALL SELECT user_id FROM test) USING (user_id)
    """
    paths = DataFolder(spark, data_folder).split_paths()
    return prepare.run_sql(spark, statement, dict(zip(("train", "val", "test"), paths)))


HELD_OUT_HISTORIES_SQL = f"""
WITH {HELD_OUT_USERS}
SELECT user_id, count, track_id FROM plays_train JOIN held_out_users USING (user_id)
"""


def downsample_train(spark: SparkSession, data_folder: str) -> DataFrame:
    """Downsample the training table and flag the rows of held-out users in ``held_out``."""
    data = DataFolder(spark, data_folder)
    downsampled_df = prepare.downsample_train(
        spark, *data.split_paths(), scratch_path(spark, "downsampled")
    )
    held_out_users = sampling.held_out_users(
        data.read("plays_validation"), data.read("plays_test")
    )
    return sampling.mark_held_out(downsampled_df, held_out_users)


DOWNSAMPLE_TRAIN_SQL = f"""
WITH {HELD_OUT_USERS}
SELECT DISTINCT user_id, count, track_id, held_out_users.user_id IS NOT NULL AS held_out
FROM plays_train LEFT JOIN held_out_users USING (user_id)
WHERE held_out OR {_SAMPLED}
"""


def fit_id_dictionaries(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit user and track ID dictionaries on the training table, indexed by descending frequency."""
    train_path = DataFolder(spark, data_folder).path("plays_train")
    return encoding.union_dictionaries(
        prepare.fit_dictionaries(spark, train_path, scratch_path(spark, "dictionaries"))
    )


FIT_ID_DICTIONARIES_SQL = f"""
WITH kept AS (FROM plays_train),{_ID_DICTIONARY_CTES}
SELECT 'user' AS kind, user_id AS label, user_num_id AS num_id, row_count FROM users
UNION ALL SELECT 'track', * FROM tracks
"""


def encode_splits(spark: SparkSession, data_folder: str) -> DataFrame:
    """Encode all three splits with dense integer IDs fitted on the training table."""
    paths = DataFolder(spark, data_folder).split_paths()
    return union_with_label(
        prepare.encode_splits(spark, *paths, scratch_path(spark, "encoded")).named(),
        "split",
    )


ENCODE_SPLITS_SQL = f"""
WITH {SPLITS},
kept AS (FROM plays_train),{_ID_DICTIONARY_CTES}
SELECT split, user_num_id, track_num_id, count FROM splits JOIN users USING (user_id) JOIN tracks USING (track_id)
"""


def write_count_variants(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return training table variants: low counts zeroed at three thresholds, and log-scaled counts."""
    train_path = DataFolder(spark, data_folder).path("plays_train")
    variants = prepare.write_count_variants(
        spark, train_path, scratch_path(spark, "variants")
    )
    return union_with_label(variants, "variant").select(
        "variant", "user_id", "track_id", "count"
    )


WRITE_COUNT_VARIANTS_SQL = f"""
SELECT variant, user_id, track_id, value AS count FROM plays_train,{_COUNT_VARIANTS}
"""


def log2_integer_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return the training table with ``floor(log2(count))`` added as ``log_count``."""
    train_df = DataFolder(spark, data_folder).read("plays_train")
    log_scaled_df = train_df.select(
        "user_id", "track_id", "count", log2_floor(col("count")).alias("log_count")
    )
    partitioned_df = partition_by_user(
        log_scaled_df, "user_id", find_hot_users(train_df, "user_id")
    )
    return write_table(partitioned_df, scratch_path(spark, "log2-int"))


LOG2_INTEGER_COUNTS_SQL = """
SELECT user_id, track_id, count, list_max([n FOR n IN range(63) IF 1::BIGINT << n <= count]) AS log_count
FROM plays_train
"""


def prepare_training_data(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the resumable preparation job and return its three encoded splits and four count variants."""
    paths = DataFolder(spark, data_folder).split_paths()
    return union_with_label(
        prepare.prepare_training_data(spark, *paths, scratch_path(spark, "prepared")),
        "dataset",
    )


PREPARE_TRAINING_DATA_SQL = f"""
WITH {SPLITS},{HELD_OUT_USERS},
kept AS (
    SELECT DISTINCT * FROM splits
    WHERE split = 'train' AND {HAS_IDS} AND count IS NOT NULL
      AND (user_id IN (FROM held_out_users) OR {_SAMPLED})
),{_ID_DICTIONARY_CTES},
encoded AS (
    FROM (FROM kept UNION ALL FROM splits WHERE split <> 'train')
    JOIN users USING (user_id) JOIN tracks USING (track_id)
)
SELECT split AS dataset, user_num_id, track_num_id, count::DOUBLE AS count FROM encoded
UNION ALL
SELECT variant, user_num_id, track_num_id, value FROM encoded,{_COUNT_VARIANTS} WHERE split = 'train'
"""
