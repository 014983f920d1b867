"""Scalar column expressions for ids, numbers, tags and timestamps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    date_from_unix_date,
    expr,
    lit,
    lower,
    md5,
    nullif,
    pmod,
    substring,
    trim,
    unix_micros,
)

SAMPLE_BUCKETS = 10_000
MICROS_PER_DAY = 86_400_000_000


def has_ids() -> Column:
    """Check that both ``user_id`` and ``track_id`` are non-null."""
    return expr("user_id IS NOT NULL AND track_id IS NOT NULL")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def portable_hash(columns: list[str], seed: int) -> Column:
    """Return an integer hash that any engine can reproduce: the first eight hex digits of the MD5 of ``seed:a:b...``.

    It depends only on the seed and column values, so it is stable across partitioning and retries.
    """
    hash_input = concat_ws(
        ":", lit(str(seed)), *(col(column).cast("string") for column in columns)
    )
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("bigint")


def in_sample(columns: list[str], fraction: float, seed: int) -> Column:
    """Check whether a row's ``portable_hash`` falls in the sample. Samples with the same seed are nested."""
    num_buckets = fraction * SAMPLE_BUCKETS
    if not (0 <= fraction <= 1 and math.isclose(num_buckets, round(num_buckets))):
        raise ValueError(
            f"the fraction must lie between 0 and 1 in steps of {1 / SAMPLE_BUCKETS}, not {fraction}"
        )
    return portable_hash(columns, seed) % SAMPLE_BUCKETS < round(num_buckets)


def clean_tag(tag: Column) -> Column:
    """Trim and lowercase a tag, returning null if the result is empty."""
    return lower(nullif(trim(tag), lit("")))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )
