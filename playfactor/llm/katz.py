"""Distributed training and scoring of an n-gram language model with Katz backoff (Katz, 1987).

With ``c`` the count of an n-gram, ``d`` its Good-Turing discount and ``h'`` the history without its first word::

    P(w | h) = d(c) * c(h, w) / total(h)    if the n-gram was seen
               backoff(h) * P(w | h')       otherwise

The backoff weight makes each history's probabilities sum to exactly 1. The mass discounted from unigrams
goes to the unknown word. Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus an end token.

A model is a directory of Parquet tables, each distributed across files by key and never collected in full::

    vocabulary/         word, count, id     ids assigned in descending count order
    ngrams/order=N/     w1 .. wN, count
    histories/order=N/  w1 .. wN-1, total, backoff
    model.json          discounts and totals; written last
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
)

from playfactor.llm.batches import SLICE_BYTES, lengths_to_offsets, iter_row_slices
from playfactor.llm.frames import WIDE_ROW_WRITE_OPTIONS, salted_join, text_or_empty
from playfactor.llm.token_blocks import (
    BLOCK_SCHEMA,
    Block,
    Lookup,
    count_keys,
    batch_by_size,
)
from playfactor.llm.words import split_words
from playfactor.operators.numbering import number_rows
from playfactor.runtime.files import HadoopFileSystem, join
from playfactor.runtime.parallel import task_count
from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import short_lived_shuffles

_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = 0, 1, 2
_END_HASH = 0

# Approximate number of tokens or distinct keys a task holds in memory, at roughly 150 bytes each.
BLOCK_TOKENS = 1 << 20

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class Corpus(NamedTuple):
    """Materialized token blocks, with the total token count and the target number of tokens per block."""

    blocks: DataFrame
    tokens: int
    block_tokens: int

    def buckets(self, table_rows: int = 0) -> int:
        """Return the number of buckets needed for each bucket of corpus and table keys to fit in one task."""
        return max(
            task_count(self.blocks.sparkSession),
            math.ceil((self.tokens + table_rows) / self.block_tokens),
        )


def good_turing_discounts(
    frequencies: Mapping[int, int], reliable_above: int
) -> list[float]:
    """Compute the Katz discount for each count from 0 to ``reliable_above + 1`` from a histogram of n-gram counts.

    Larger counts are not discounted, nor are counts whose estimate falls outside (0, 1], as on tiny corpora.
    """
    discounts = [1.0] * (reliable_above + 2)
    cutoff_mass = (reliable_above + 1) * frequencies.get(reliable_above + 1, 0)
    if cutoff_mass < frequencies.get(1, 0):
        correction = cutoff_mass / frequencies[1]
        for count in filter(frequencies.get, range(1, reliable_above + 1)):
            ratio = (
                (count + 1)
                * frequencies.get(count + 1, 0)
                / (count * frequencies[count])
            )
            if correction < ratio <= 1:
                discounts[count] = (ratio - correction) / (1 - correction)
    return discounts


def train_katz(
    docs: DataFrame,
    path: str,
    scratch: Scratch,
    order: int = 2,
    training: Column | None = None,
    reliable_above: int = 5,
    block_tokens: int = BLOCK_TOKENS,
) -> tuple["KatzModel", Corpus]:
    """Train and save a new model, and return it with the encoded corpus of all rows.

    Training uses the rows where ``training`` is true (all by default). N-grams are not pruned. If discounting
    removes no mass from a history, its total is incremented by one so that no text has zero probability.
    A null or empty text yields only the end token, duplicate rows each count, and rows with a null id are
    dropped. A model trained on no rows gives the unknown word probability 1.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    spark = docs.sparkSession
    HadoopFileSystem(spark).require_absent(path)

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join(path, name), compression="zstd")
        return spark.read.schema(df.schema).parquet(join(path, name))

    def compute_level_stats(counts: DataFrame) -> dict:
        frequencies = dict(
            counts.groupBy(least("count", lit(reliable_above + 2))).count().collect()
        )
        return {
            "rows": sum(frequencies.values()),
            "discounts": good_turing_discounts(frequencies, reliable_above),
        }

    with short_lived_shuffles(spark):
        with Scratch(spark) as temp_scratch:
            hashed = _tokenize(
                docs,
                lit(True) if training is None else training,
                block_tokens,
                temp_scratch,
            )
            word_counts = temp_scratch.table(
                count_keys(
                    hashed.blocks,
                    partial(_training_ngrams, 1),
                    ["word"],
                    hashed.buckets(),
                )
            )
            numbered = number_rows(
                word_counts, [desc("count"), asc("word")], "id", temp_scratch, "bigint"
            )
            vocabulary = write_and_reload(
                numbered.withColumn("id", col("id") + _FIRST_WORD_ID), "vocabulary"
            )
            levels = [compute_level_stats(vocabulary)]
            corpus = _encode(hashed, vocabulary, levels[0]["rows"], scratch)

        unigrams, lower_order_probs = (
            _Unigrams.of(vocabulary, levels[0]["discounts"]),
            None,
        )
        for n in range(2, order + 1):
            ngram_counts = count_keys(
                corpus.blocks,
                partial(_training_ngrams, n),
                _ngram_key_columns(n),
                corpus.buckets(),
            )
            ngrams = write_and_reload(ngram_counts, f"ngrams/order={n}")
            levels.append(compute_level_stats(ngrams))
            discount = lit(levels[-1]["discounts"])[
                least("count", lit(reliable_above + 1))
            ]
            ngrams = ngrams.withColumn("kept", discount * col("count"))
            histories = write_and_reload(
                _histories(ngrams, n, unigrams, lower_order_probs),
                f"histories/order={n}",
            )
            lower_order_probs = salted_join(
                ngrams, histories, _ngram_key_columns(n - 1), f"w{n}"
            ).selectExpr(*_ngram_key_columns(n), "kept / total")
    HadoopFileSystem(spark).write_json(
        join(path, "model.json"), {"tokens": unigrams.tokens, "levels": levels}
    )
    return KatzModel(spark, path), corpus


class KatzModel:
    """A saved Katz backoff model. ``order`` is the n-gram order and ``tokens`` is the training token count."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        metadata = HadoopFileSystem(spark).read_json(join(path, "model.json"))
        self._levels = metadata["levels"]
        self.order = len(self._levels)
        self.tokens = metadata["tokens"]

    def table(self, name: str) -> DataFrame:
        """Read one of the model's tables, such as ``ngrams/order=2``."""
        return self._spark.read.parquet(join(self._path, name))

    def encode(
        self, docs: DataFrame, scratch: Scratch, block_tokens: int = BLOCK_TOKENS
    ) -> Corpus:
        """Encode documents with this model's vocabulary for scoring. Rows are handled as in ``train_katz``."""
        with short_lived_shuffles(self._spark), Scratch(self._spark) as temp_scratch:
            hashed = _tokenize(docs, lit(False), block_tokens, temp_scratch)
            return _encode(
                hashed, self.table("vocabulary"), self._levels[0]["rows"], scratch
            )

    def score(
        self, corpus: Corpus, scratch: Scratch, base_smoothing: float = 0.1
    ) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row of a corpus.

        ``score`` is the text's log10 probability. ``base_score`` is the same under a unigram baseline that
        adds ``base_smoothing`` to every word count, including the unknown word's.
        """
        discounts = [np.array(level["discounts"]) for level in self._levels]
        unigrams = _Unigrams.of(self.table("vocabulary"), discounts[0])
        base_total = self.tokens + base_smoothing * (self._levels[0]["rows"] + 1)

        lookups, lookup_results = {}, None
        with short_lived_shuffles(self._spark):
            for n in range(2, self.order + 1):
                num_buckets = corpus.buckets(self._levels[n - 1]["rows"])
                lookups[f"ngrams/order={n}"] = Lookup(
                    partial(_ngrams, n), n, num_buckets
                )
                lookups[f"histories/order={n}"] = Lookup(
                    partial(_ngram_histories, n), n - 1, num_buckets
                )
            for name, lookup in lookups.items():
                table_results = scratch.table(
                    lookup.replies(corpus.blocks, self.table(name)),
                    WIDE_ROW_WRITE_OPTIONS,
                )
                tagged = table_results.withColumn("table", lit(name))
                lookup_results = (
                    tagged
                    if lookup_results is None
                    else lookup_results.unionByName(tagged)
                )

        def score_block(row: pa.Table, block_results: pa.Table) -> pa.Table:
            block = Block.from_row(row)
            steps = unigrams.steps_of(block.tokens)

            def lookup_values(name: str) -> np.ndarray:
                return lookups[name].values(
                    block, block_results.filter(pc.equal(block_results["table"], name))
                )

            def compute_probs(n: int) -> np.ndarray:
                if n == 1:
                    return unigrams.shares[steps]
                (count,), (total, backoff) = lookup_values(
                    f"ngrams/order={n}"
                ), lookup_values(f"histories/order={n}")
                backoff_probs = np.where(
                    total > 0, backoff.view(np.float64), 1.0
                ) * compute_probs(n - 1)
                return np.where(
                    count > 0,
                    _apply_discounts(count, discounts[n - 1]) / np.maximum(total, 1),
                    backoff_probs,
                )

            def sum_by_document(token_values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(
                    token_values, lengths_to_offsets(block.lengths)[:-1]
                )

            base_probs = (unigrams.counts[steps] + base_smoothing) / base_total
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "n_tokens": block.lengths,
                    "n_known": sum_by_document(
                        (block.tokens != _UNKNOWN_ID).astype(np.int64)
                    ),
                    "base_score": sum_by_document(np.log10(base_probs)),
                    "score": sum_by_document(np.log10(compute_probs(len(discounts)))),
                }
            )

        return (
            corpus.blocks.groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
            .applyInArrow(score_block, _SCORE_SCHEMA)
        )


class _Unigrams(NamedTuple):
    """Unigram counts and probabilities, stored as step functions of the word id.

    There is one step per distinct count, so there are fewer than ``sqrt(2 * tokens)`` steps.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    shares: np.ndarray
    tokens: int

    @classmethod
    def of(cls, vocabulary: DataFrame, discounts: Sequence[float]) -> "_Unigrams":
        steps = vocabulary.groupBy("count").agg(F.min("id"), F.count("*")).collect()
        counts, first_ids, words_per_step = np.array(
            [(0, _UNKNOWN_ID, 1), *sorted(steps, reverse=True)], np.int64
        ).T
        discounted = _apply_discounts(counts, np.array(discounts))
        num_tokens = int(words_per_step @ counts)
        leftover_mass = words_per_step @ (counts - discounted)
        discounted[0] = leftover_mass or 1
        return cls(
            first_ids.copy(),
            counts,
            discounted / (num_tokens if leftover_mass else num_tokens + 1),
            num_tokens,
        )

    def steps_of(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, "right") - 1


def _ngram_key_columns(n: int) -> list[str]:
    return [f"w{position}" for position in range(1, n + 1)]


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _ngrams(n: int, block: Block) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each document with start tokens."""
    ngrams = np.empty((n, len(block.tokens)), np.int64)
    ngrams[-1] = block.tokens
    for row in reversed(range(n - 1)):
        ngrams[row, 1:] = ngrams[row + 1, :-1]
        ngrams[row, lengths_to_offsets(block.lengths)[:-1]] = _START_ID
    return ngrams


def _training_ngrams(n: int, block: Block) -> np.ndarray:
    return _ngrams(n, block).compress(np.repeat(block.training, block.lengths), axis=1)


def _ngram_histories(n: int, block: Block) -> np.ndarray:
    return _ngrams(n, block)[:-1]


def _tokenize(
    docs: DataFrame, training: Column, block_tokens: int, scratch: Scratch
) -> Corpus:
    """Tokenize documents into blocks of word hashes."""

    def tokenize_batch(batch: pa.RecordBatch) -> Block:
        words = split_words(pc.ascii_lower(batch["text"]))
        tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_HASH)
        return Block(
            np.array(batch["doc_id"]),
            np.diff(words.bounds) + 1,
            np.array(batch["training"]),
            tokens,
        )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = map(
            tokenize_batch, iter_row_slices(batches, min(SLICE_BYTES, block_tokens))
        )
        for group in batch_by_size(parts, lambda part: len(part.tokens), block_tokens):
            yield Block(*map(np.concatenate, zip(*group))).to_row()

    valid_docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        training.eqNullSafe(True).alias("training"),
    )
    numbered = valid_docs.mapInArrow(build_blocks, BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks = scratch.table(numbered, WIDE_ROW_WRITE_OPTIONS)
    return Corpus(
        blocks,
        blocks.select(explode("lengths")).groupBy().sum().first()[0] or 0,
        block_tokens,
    )


def _encode(
    hashed: Corpus, vocabulary: DataFrame, vocab_size: int, scratch: Scratch
) -> Corpus:
    """Replace the word hashes in each block with vocabulary ids."""
    id_lookup = Lookup(partial(_ngrams, 1), 1, hashed.buckets(vocab_size))

    def encode_block(row: pa.Table, block_results: pa.Table) -> pa.Table:
        block = Block.from_row(row)
        encoded = block._replace(tokens=id_lookup.values(block, block_results)[0])
        return pa.table(encoded.to_row()).append_column("block", row["block"])

    with Scratch(scratch.spark) as temp_scratch:
        lookup_results = temp_scratch.table(
            id_lookup.replies(hashed.blocks, vocabulary.select("word", "id")),
            WIDE_ROW_WRITE_OPTIONS,
        )
        cogrouped = hashed.blocks.groupBy("block").cogroup(
            lookup_results.groupBy("block")
        )
        return hashed._replace(
            blocks=scratch.table(
                cogrouped.applyInArrow(encode_block, f"{BLOCK_SCHEMA}, block bigint"),
                WIDE_ROW_WRITE_OPTIONS,
            )
        )


def _histories(
    ngrams: DataFrame, n: int, unigrams: _Unigrams, lower_order_probs: DataFrame | None
) -> DataFrame:
    """Compute each history's ``total`` and ``backoff``: its leftover mass over the lower-order mass of unseen words."""
    if lower_order_probs is None:

        @arrow_udf("double")
        def unigram_probability(ids: pa.Array) -> pa.Array:
            return pa.array(unigrams.shares[unigrams.steps_of(ids.to_numpy())])

        ngrams = ngrams.withColumn("lower", unigram_probability(f"w{n}"))
    else:
        ngrams = salted_join(
            ngrams,
            lower_order_probs.toDF(*_ngram_key_columns(n)[1:], "lower"),
            _ngram_key_columns(n)[1:],
            "w1",
        )
    return (
        ngrams.groupBy(_ngram_key_columns(n - 1))
        .agg(
            expr("sum(count) AS seen"),
            expr("sum(count - kept) AS freed"),
            expr("sum(lower) AS lower"),
        )
        .selectExpr(
            *_ngram_key_columns(n - 1),
            "if(freed > 0, seen, seen + 1) AS total",
            "if(freed > 0, freed, 1) AS freed",
            "lower",
        )
        .selectExpr(
            *_ngram_key_columns(n - 1),
            "total",
            "freed / total / (1 - lower) AS backoff",
        )
    )
