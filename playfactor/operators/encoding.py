"""Dictionary encoding of string ids as dense integers. Dictionaries are lookup tables applied with joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    when,
    xxhash64,
)

from playfactor.functions.scalars import has_ids
from playfactor.model import KINDS, Dictionaries
from playfactor.operators.numbering import number_rows
from playfactor.operators.plays import union_with_label
from playfactor.operators.skew import HotKeys, skew_safe_join, partition_by_user
from playfactor.runtime.limits import HOT_KEY_ROWS, is_small
from playfactor.runtime.parallel import run_concurrently
from playfactor.runtime.scratch import Scratch


def _row_counts(rows: DataFrame, kind: str) -> DataFrame:
    return (
        rows.dropna(subset=f"{kind}_id")
        .groupBy(f"{kind}_id")
        .agg(count("*").alias("row_count"))
    )


def _assign_ids_by_frequency(
    counts: DataFrame, kind: str, scratch: Scratch, id_type: str
) -> DataFrame:
    return number_rows(
        counts,
        [desc("row_count"), asc(f"{kind}_id")],
        f"{kind}_num_id",
        scratch,
        id_type,
    )


def fit_dictionary(
    train: DataFrame, kind: str, scratch: Scratch, id_type: str = "int"
) -> DataFrame:
    """Assign zero-based ids to users or tracks by descending ``row_count``, breaking ties in code point order.

    Rows with a null user can never be encoded, so they are excluded from the track counts too. Fails if
    the number of ids overflows ``id_type``; use ``bigint`` in that case.
    """
    counts = _row_counts(train.dropna(subset="user_id"), kind)
    return _assign_ids_by_frequency(counts, kind, scratch, id_type).select(
        f"{kind}_id", f"{kind}_num_id", "row_count"
    )


def fit_dictionaries(
    train: DataFrame, scratch: Scratch, id_type: str = "int"
) -> Dictionaries:
    """Fit the user and track dictionaries on a training table."""
    return Dictionaries(
        *run_concurrently(
            scratch.spark,
            lambda kind: fit_dictionary(train, kind, scratch, id_type),
            KINDS,
        )
    )


def extend_dictionary(
    existing: DataFrame, rows: DataFrame, kind: str, scratch: Scratch
) -> DataFrame:
    """Append unseen ids from ``rows`` to ``existing``, flagged ``is_new`` and numbered after its maximum numeric id.

    New ids are ordered by descending row count. Existing ids never change, so previously encoded tables stay valid.
    """
    id_col, num_col = f"{kind}_id", f"{kind}_num_id"
    added = _assign_ids_by_frequency(
        _row_counts(rows, kind).join(existing, id_col, "left_anti"),
        kind,
        scratch,
        "bigint",
    )
    next_id = existing.agg(coalesce(F.max(num_col).cast("bigint") + 1, lit(0))).scalar()
    added = added.select(id_col, (col(num_col) + next_id).alias(num_col))
    return union_with_label(
        {False: existing.select(id_col, num_col), True: added}, "is_new"
    ).select(id_col, num_col, "is_new")


def union_dictionaries(dictionaries: Dictionaries) -> DataFrame:
    """Union the user and track dictionaries into one ``(kind, label, num_id, ...)`` table."""
    renamed = {
        kind: dictionary.withColumnsRenamed(
            {f"{kind}_id": "label", f"{kind}_num_id": "num_id"}
        )
        for kind, dictionary in zip(KINDS, dictionaries)
    }
    return union_with_label(renamed, "kind")


def with_numeric_ids(
    rows: DataFrame,
    dictionaries: Dictionaries,
    how: str = "inner",
    broadcast: bool = True,
) -> DataFrame:
    """Add ``user_num_id`` and ``track_num_id``. Rows with a null or unknown id are kept only in a left join."""
    lookups = {
        f"{kind}_id": dictionary.select(f"{kind}_id", f"{kind}_num_id")
        for kind, dictionary in zip(KINDS, dictionaries)
    }
    return skew_safe_join(rows, lookups, how, broadcast).select(
        *rows.columns, "user_num_id", "track_num_id"
    )


def encode(plays: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return ``(user_num_id, track_num_id, count)`` for each row whose ids are both in the dictionaries."""
    return with_numeric_ids(plays, dictionaries).select(
        "user_num_id", "track_num_id", "count"
    )


def encode_known(plays: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Encode rows whose ids are all in the dictionaries, such as the rows the dictionaries were fitted on.

    Large tables use 64-bit hashes as join keys to avoid shuffling the raw ids. To keep the result exact, each
    dictionary is checked for hash collisions and is joined on its raw ids if it has any.
    """
    if is_small(plays):
        return encode(plays, dictionaries)
    lookups = []
    for kind, dictionary in zip(KINDS, dictionaries):
        id_col = f"{kind}_id"
        if dictionary.groupBy(_short_key(id_col)).count().filter("count > 1").isEmpty():
            plays, dictionary = (
                df.withColumn(id_col, _short_key(id_col)) for df in (plays, dictionary)
            )
        lookups.append(dictionary)
    return encode(plays, Dictionaries(*lookups))


def _short_key(label: str) -> Column:
    return xxhash64(label)


def partition_encoded(
    encoded: DataFrame, dictionaries: Dictionaries, split_hot_users: bool = False
) -> DataFrame:
    """Partition by user the table the dictionaries were fitted on, reusing their row counts to detect hot keys."""
    hot_key_threshold = HOT_KEY_ROWS.of(encoded.sparkSession)
    hot_keys = (
        None
        if is_small(encoded)
        else HotKeys.from_counts(dictionaries.users, "user_num_id", hot_key_threshold)
    )
    return partition_by_user(encoded, "user_num_id", hot_keys, split_hot_users)


def encode_with_status(plays: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return all rows with any matching numeric ids and a ``status``: ``encoded``, or the failure reason."""
    status = (
        when(~has_ids(), "null_id")
        .when(isnull("user_num_id"), "unknown_user")
        .when(isnull("track_num_id"), "unknown_track")
        .otherwise("encoded")
    )
    return with_numeric_ids(plays, dictionaries, "left").withColumn("status", status)
