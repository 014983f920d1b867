"""Exact deduplication against a persistent digest index, using only DataFrame operations.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null is treated as
an empty string. The first document indexed is kept; within a batch, the one with the smallest id is kept.
"""

import uuid
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from playfactor.llm.frames import select_texts_with_id, salted_join, text_or_empty
from playfactor.runtime.files import HadoopFileSystem, join
from playfactor.runtime.parallel import task_count
from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import temporary_settings

# This rule would push the anti-join below a batch's aggregation and bucketing. All duplicates of a
# text would then land in one partition, and the index might be shuffled.
_EXCLUDED_RULES = "spark.sql.optimizer.excludedRules"
_PUSH_DOWN_ANTI_JOIN = (
    "org.apache.spark.sql.catalyst.optimizer.PushDownLeftSemiAntiJoin"
)


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the normalised text."""
    return unhex(sha2(regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex(ExitStack):
    """A Parquet table of ``(digest, keep_id)`` for every text seen so far, bucketed and sorted by digest.

    Each batch is repartitioned to match the buckets and sort-merge joined, so the index is never shuffled.
    The directory is created if missing, with ``buckets`` buckets (one per task by default), and outlives
    the ``with`` block, which only registers it in the session catalog. Concurrent writers are not supported.
    To compact or rebucket the index, ``add`` its ``entries`` to a new one.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__()
        fs = HadoopFileSystem(spark)
        layout_path = join(path, "layout.json")
        if not fs.exists(layout_path):
            fs.write_json(layout_path, {"buckets": buckets or task_count(spark)})
        self.buckets = int(fs.read_json(layout_path)["buckets"])
        if buckets not in (None, self.buckets):
            raise ValueError(f"{path} has {self.buckets} buckets, not {buckets}")
        self._spark = spark
        self._location = join(path, "entries")
        self._table = f"digest_index_{uuid.uuid4().hex}"

    def __enter__(self) -> "DigestIndex":
        HadoopFileSystem(self._spark).make_folder(self._location)
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        self.callback(self._spark.sql, f"DROP TABLE {self._table}")
        rules = filter(
            None, [self._spark.conf.get(_EXCLUDED_RULES, None), _PUSH_DOWN_ANTI_JOIN]
        )
        self.enter_context(
            temporary_settings(self._spark, {_EXCLUDED_RULES: ",".join(rules)})
        )
        return self

    def entries(self) -> DataFrame:
        """Return the index as a DataFrame."""
        return self._spark.table(self._table)

    def merge_join(self, batch: DataFrame, how: str) -> DataFrame:
        """Sort-merge join a batch of distinct digests with the index, bucket by bucket."""
        return batch.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def add(self, entries: DataFrame) -> None:
        """Append the digests that are not yet indexed, each with its smallest ``keep_id``.

        This is idempotent, so an interrupted job can safely be rerun.
        """
        deduplicated = entries.groupBy("digest").agg(F.min("keep_id").alias("keep_id"))
        self.merge_join(deduplicated, "left_anti").write.insertInto(self._table)


def _index_batch(
    docs: DataFrame, index: DigestIndex, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Index a batch, and return its ``(doc_id, digest)`` rows and ``(digest, group_size, keep_id)`` groups."""
    digests = scratch.table(
        select_texts_with_id(docs).select("doc_id", text_digest().alias("digest"))
    )
    index.add(digests.withColumnRenamed("doc_id", "keep_id"))
    group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
    return digests, scratch.table(index.merge_join(group_sizes, "inner"))


def mark_exact_duplicates(
    docs: DataFrame, index: DigestIndex, scratch: Scratch
) -> DataFrame:
    """Add a batch to the index, and return ``(doc_id, keep_id, group_size, kept, digest)`` for each of its rows.

    ``group_size`` counts the batch's rows with that text, and ``kept`` is ``doc_id = keep_id``. Every
    occurrence of a duplicate row is counted and returned. Rows with a null id are dropped.
    """
    digests, groups = _index_batch(docs, index, scratch)
    return salted_join(digests, groups, ["digest"], spread_by="doc_id").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, scratch: Scratch
) -> DataFrame:
    """Add a batch to the index, and return the rows that ``mark_exact_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated to one row.
    """
    _, groups = _index_batch(docs, index, scratch)
    canonical_keys = groups.select(col("keep_id").alias("doc_id"), "digest")
    # A non-nullable join key avoids an inferred null filter, which would compute every digest a second time.
    digest = coalesce(text_digest(), lit(b""))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy(xxhash64("row.text"))
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(
            struct("*").alias("row"),
            col("doc_id").cast("bigint"),
            digest.alias("digest"),
        )
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(canonical_keys.hint("merge"), ["doc_id", "digest"])
        .select("row.*")
    )
