"""Train/validation/test splitting, and downsampling that preserves the histories of held-out users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playfactor.functions.scalars import has_ids, in_sample, portable_hash
from playfactor.operators.skew import find_hot_users, skew_safe_join, partition_by_user
from playfactor.runtime.scratch import Scratch

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 1


def split_plays(
    plays: DataFrame,
    validation_fraction: float,
    test_fraction: float,
    seed: int,
    scratch: Scratch,
) -> dict[str, DataFrame]:
    """Split plays into train, validation and test, holding out about half the tracks of the given fractions of users.

    A sampled user's track is held out if its hash lies in the upper half of that user's hash range.
    This avoids a sort, keeps all rows of a pair in the same split, and always leaves some training history.
    """
    is_sampled = has_ids() & in_sample(
        ["user_id"], validation_fraction + test_fraction, seed
    )
    is_validation = in_sample(["user_id"], validation_fraction, seed)
    pair_hash = portable_hash(["user_id", "track_id"], seed)
    midpoint = ((F.min(pair_hash) + F.max(pair_hash)) / 2).alias("middle")
    midpoints = {
        "user_id": scratch.table(
            plays.filter(is_sampled).groupBy("user_id").agg(midpoint)
        )
    }

    is_held_out = has_ids() & (pair_hash > col("middle")).eqNullSafe(True)
    held_out = scratch.table(
        skew_safe_join(plays.filter(is_sampled), midpoints)
        .filter(is_held_out)
        .select(plays.columns)
    )
    return {
        "train": skew_safe_join(plays, midpoints, "left")
        .filter(~is_held_out)
        .select(plays.columns),
        "validation": held_out.filter(is_validation),
        "test": held_out.filter(~is_validation),
    }


def held_out_users(validation: DataFrame, test: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values in the validation and test sets."""
    return (
        validation.select("user_id").union(test.select("user_id")).dropna().distinct()
    )


def mark_held_out(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag for whether the row's user is in ``users``, which must be distinct."""
    flagged = skew_safe_join(
        plays, {"user_id": users.withColumn("held_out", lit(True))}, "left"
    )
    return flagged.select(*plays.columns, col("held_out").isNotNull().alias("held_out"))


def downsample(
    train: DataFrame,
    users: DataFrame | None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return all rows of ``users`` plus a sample of the remaining rows, deduplicated.

    Held-out users keep their full history, so their vectors can still be learned and evaluated.
    If ``users`` is None, ``train`` must come from ``mark_held_out``, which lets several samples reuse that join.
    """
    is_sampled = in_sample(["user_id", "track_id", "count"], fraction, seed)
    flagged = train if users is None else mark_held_out(train, users)
    return flagged.filter(col("held_out") | is_sampled).drop("held_out").distinct()


def downsample_by_user(
    train: DataFrame,
    users: DataFrame,
    fraction: float,
    seed: int,
    split_hot_users: bool = False,
) -> DataFrame:
    """Apply ``downsample`` and partition the result with ``partition_by_user``."""
    sampled = downsample(train, users, fraction, seed)
    return partition_by_user(
        sampled, "user_id", find_hot_users(train, "user_id"), split_hot_users
    )
