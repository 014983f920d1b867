"""Byte-level BPE as recursive SQL, run by an in-process DuckDB in each task.

A word starts as one row per byte. Each step joins the rows with the merge table and merges every word's
leftmost lowest-rank pair, until no merge applies. Decoding joins ids with the vocabulary and
aggregates the bytes in order. Each worker caches the words it has encoded, and no shuffle is needed.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from playfactor.kernels.arrow import from_ragged, to_ragged
from playfactor.llm.batches import (
    as_bytes,
    positions_within_runs,
    slice_by_size,
    iter_text_slices,
)
from playfactor.llm.frames import text_or_empty
from playfactor.llm.tokens import ID_LIST_TYPE, SegmentCache, cache_per_worker, regroup

# The split pattern of the GPT-2 family: contractions, letters, digits, other symbols, and whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The id of a merged token is its rank. The right row of a pair is kept because it already holds the next token.
_ENCODE_SQL = """
WITH RECURSIVE state(word, position, token, next_token, finished) AS (
    SELECT word, position, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) + position) AS choice
            FROM state JOIN merges USING (token, next_token)
            WHERE NOT finished
            GROUP BY word
        ), step AS (
            SELECT state.*, (choice >> 32)::INT AS merged, (choice & 4294967295)::INT AS place
            FROM state LEFT JOIN best USING (word)
            WHERE NOT finished
        )
        SELECT
            word,
            if(position > place, position - 1, position),
            if(position = place + 1, merged, token),
            if(position = place - 1, merged, next_token),
            place IS NULL
        FROM step
        WHERE position IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE finished ORDER BY word, position
"""

_DECODE_SQL = """
SELECT document, unhex(string_agg(coalesce(digits, error('unknown token id')), '' ORDER BY position))
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY document
"""

# One merge per step is quadratic in word length. Longer words use an equivalent heap-based algorithm.
_MAX_SQL_WORD_LENGTH = 128

_ROWS_PER_QUERY = 1 << 18


class BytePairCodec:
    """BPE codec that matches tiktoken given the same ranks and ``WORD_PATTERN``, without special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "merged"],
        )
        self.vocabulary = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )

    @classmethod
    def load(cls, path: str) -> "BytePairCodec":
        """Load a rank file from the driver's local filesystem. Each line holds a base64 token and its rank."""
        fields = Path(path).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of ``text``. Null or empty text produces an empty list."""
        get_database = cache_per_worker(docs.sparkSession, lambda: _Database(self))

        @arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(get_database().encode, iter_text_slices(batches))

        return docs.withColumn("ids", encode_udf(text_or_empty()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the ``decoded`` bytes of each row's ``ids``. Null lists count as empty; unknown ids raise an error."""
        get_database = cache_per_worker(df.sparkSession, lambda: _Database(self))

        @arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(get_database().decode, batches)

        return df.withColumn("decoded", decode_udf(col("ids").cast("array<int>")))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in one pass, using half as many Python workers."""
        get_database = cache_per_worker(docs.sparkSession, lambda: _Database(self))

        @arrow_udf("ids array<int>, decoded binary")
        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(get_database().encode, iter_text_slices(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, get_database().decode(ids)], ["ids", "decoded"]
                )

        result = docs.withColumn("ids", round_trip_udf(text_or_empty()))
        return result.withColumns(
            {"ids": col("ids.ids"), "decoded": col("ids.decoded")}
        )


class _Database:
    """A worker's single-threaded, in-memory DuckDB database holding the vocabulary and merge tables."""

    def __init__(self, codec: BytePairCodec):
        self._ranks = dict(
            zip(
                codec.vocabulary["bytes"].to_pylist(),
                codec.vocabulary["token"].to_pylist(),
            )
        )
        self._byte_tokens = np.array(
            [self._ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pattern = regex.compile(WORD_PATTERN)
        self._connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._connection.from_arrow(codec.merges).create("merges")
        self._connection.from_arrow(codec.vocabulary).project(
            "token, hex(bytes) AS digits"
        ).create("vocabulary")
        self.encode = SegmentCache(self._encode)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = map(self._pattern.findall, texts.to_numpy(zero_copy_only=False))
        words = pa.array(word_lists, pa.list_(pa.string()), size=len(texts))
        dict_encoded = pc.dictionary_encode(words.flatten())
        distinct = dict_encoded.dictionary.cast(pa.binary())
        parts = [
            self._merge(distinct[chunk])
            for chunk in slice_by_size(as_bytes(distinct)[1], _ROWS_PER_QUERY)
        ]
        ids = pa.concat_arrays([pa.array([], ID_LIST_TYPE), *parts])
        return regroup(ids.take(dict_encoded.indices), words.offsets.to_numpy())

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = as_bytes(words)
        lengths = np.diff(offsets)
        # A word that is already in the vocabulary maps directly to its token.
        ranks = np.array(
            [
                self._ranks.get(word, -1)
                for word in words.to_numpy(zero_copy_only=False)
            ],
            np.int32,
        )
        use_heap = (ranks < 0) & (lengths > _MAX_SQL_WORD_LENGTH)

        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        cols = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "position": positions_within_runs(lengths).astype(np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._connection.register(
            "word_bytes",
            pa.table(cols).filter(np.repeat((ranks < 0) & ~use_heap, lengths)),
        )
        merged = self._connection.execute(_ENCODE_SQL).fetchnumpy()

        parts = [
            (merged["word"], merged["token"]),
            (np.flatnonzero(ranks >= 0), ranks[ranks >= 0]),
        ]
        for word_id in np.flatnonzero(use_heap):
            ids = np.array(merge_by_heap(words[word_id].as_py(), self._ranks), np.int32)
            parts.append((np.full(len(ids), word_id), ids))
        word_ids, ids = map(np.concatenate, zip(*parts))
        return from_ragged(
            np.bincount(word_ids, minlength=len(words)),
            ids[np.argsort(word_ids, kind="stable")],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Long lists are split across several queries."""
        lengths, ids = to_ragged(id_lists)
        docs = np.repeat(np.arange(len(id_lists), dtype=np.int32), lengths)
        parts = [[] for _ in range(len(id_lists))]
        for start in range(0, len(ids), _ROWS_PER_QUERY):
            span = slice(start, start + _ROWS_PER_QUERY)
            cols = {
                "document": docs[span],
                "position": np.arange(len(ids[span]), dtype=np.int32),
                "token": ids[span],
            }
            self._connection.register("tokens", pa.table(cols))
            for doc, part in self._connection.execute(_DECODE_SQL).fetchall():
                parts[doc].append(part)
        return pa.array(map(b"".join, parts), pa.binary(), size=len(parts))


def merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging its leftmost lowest-rank pair until no merge applies, in O(n log n)."""
    ends = {start: start + 1 for start in range(len(word))}
    prev_starts = {start + 1: start for start in range(len(word))}
    heap = []

    def push_pair(left: int | None) -> None:
        if (
            left is not None
            and ends[left] in ends
            and (rank := ranks.get(word[left : ends[ends[left]]])) is not None
        ):
            heapq.heappush(heap, (rank, left, ends[left], ends[ends[left]]))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, left, middle, right = heapq.heappop(heap)
        if ends.get(left) == middle and ends.get(middle) == right:
            ends[left], prev_starts[right] = ends.pop(middle), left
            push_pair(left)
            push_pair(prev_starts.get(left))
    return [ranks[word[start:stop]] for start, stop in ends.items()]
