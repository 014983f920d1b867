"""Text tokenization with a cache that encodes each distinct word once per worker."""

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playfactor.kernels.arrow import from_ragged
from playfactor.llm.batches import as_bytes, from_bytes

# Maps an array of texts to one list of token ids per text.
Encoder = Callable[[pa.Array], pa.ListArray]

Built = TypeVar("Built")

ID_LIST_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 20 << 20
_SEGMENTS_PER_CALL = 1_000

# Lookup table of bytes that end a word. Excludes characters used in special tokens.
_WORD_ENDINGS = np.isin(np.arange(256), list(b'.,;:!?"#$%&)*\n'))

# Covers every boundary type in ``split_segments`` and every substitution in ``_normalize_texts``.
_PROBE_TEXT = (
    "One of  THE 1 000 words , isn't\nit?! So: \t é \u0301 x;  y, z.\n\n End!  "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls ``build`` once per Python worker rather than once per task.

    A worker keeps its copy of a broadcast value between tasks and releases it when the job finishes.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_create


def regroup(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and separators, returning the segments and each text's offsets into them.

    Splits occur before a space adjacent to a visible ASCII character, or between an ASCII letter and a
    punctuation mark or newline. A tokenizer that separates letters from punctuation, and drops spaces or
    attaches them to the next word, encodes the two sides of such a boundary independently.
    """
    data, offsets = as_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    is_visible = (data > 0x20) & (data < 0x7F)
    has_visible_neighbor = np.zeros(len(data), bool)
    has_visible_neighbor[1:] = is_visible[:-1]
    has_visible_neighbor[:-1] |= is_visible[1:] & ~is_start[1:-1]
    is_start[:-1] |= has_visible_neighbor & (data == 0x20)
    is_start[1:-1] |= ((data[:-1] | 0x20) - ord("a") < 26) & _WORD_ENDINGS.take(
        data[1:]
    )
    starts = np.flatnonzero(is_start)
    return from_bytes(data, starts, pa.string()), np.searchsorted(starts, offsets)


class SegmentCache:
    """A caching encoder that delegates only uncached segments to a slower one. Evicts the newest entries when full."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        segments, offsets = split_segments(texts)
        num_cached = len(self._segments)
        if self._segments.nbytes + self._ids.nbytes > _CACHE_BYTES:
            num_cached //= 2
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._segments[:num_cached], segments])
        )
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], self._encode(dict_array.dictionary[num_cached:])]
        )
        self._segments = dict_array.dictionary
        return regroup(self._ids.take(dict_array.indices[num_cached:]), offsets)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` tokenizer that is shipped with tasks, so executors do not need the file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a tokenizer's JSON file on the machine that submits the job."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(Tokenizer.from_str(self.definition).get_vocab().values())

    def encoder(self, end_id: int) -> Encoder:
        """Return a function that encodes whole texts without adding special tokens, then appends ``end_id`` to each.

        Uses the fastest of three strategies that matches the tokenizer's output on a probe text: caching
        words with case and whitespace normalized, caching segments, or encoding each text directly.
        """
        # Spark runs one task per core, so the library's own threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        text_encoder = partial(
            _encode_in_batches, partial(_encode_separately, tokenizer)
        )
        strategies = [SegmentCache(text_encoder), text_encoder]
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            word_ends = [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
            word_encoder = SegmentCache(
                partial(_encode_words, tokenizer, np.array(word_ends))
            )
            strategies.insert(
                0, lambda texts: word_encoder(_normalize_texts(texts, special_tokens))
            )

        probe = pa.array([_PROBE_TEXT, *special_tokens])
        encode = next(
            strategy
            for strategy in strategies
            if strategy(probe).equals(text_encoder(probe))
        )
        return lambda texts: _append(encode(texts), end_id)


def _normalize_texts(texts: pa.Array, special_tokens: list[str]) -> pa.Array:
    """Replace newlines with spaces and lowercase A-Z, except where a combining accent could follow.

    Returns the input unchanged if the result would contain a special token.
    """
    data, offsets = as_bytes(texts)
    normalized = np.where(data == ord("\n"), np.uint8(0x20), data)
    normalized[:-1][(data[:-1] - ord("A") < 26) & (data[1:] < 0x80)] |= 0x20
    buffer = normalized.tobytes()
    return (
        texts
        if any(token.encode() in buffer for token in special_tokens)
        else from_bytes(normalized, offsets, pa.string())
    )


def _encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    batches = [
        encode(strings[start : start + _SEGMENTS_PER_CALL])
        for start in range(0, len(texts), _SEGMENTS_PER_CALL)
    ]
    return pa.concat_arrays([pa.array([], ID_LIST_TYPE), *batches])


def _encode_separately(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encoding = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
    return from_ragged(lengths, np.array(encoding.ids, np.int32))


def _encode_words(
    tokenizer: Tokenizer, word_ends: np.ndarray, segments: pa.Array
) -> pa.ListArray:
    """Encode segments, joining alphabetic words into one text (twice as fast) and splitting on end-of-word tokens."""

    def encode_joined(words: list[str]) -> pa.ListArray:
        ids = np.array(
            tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[
                0
            ].ids,
            np.int32,
        )
        lengths = np.diff(np.flatnonzero(np.isin(ids, word_ends)), prepend=-1)
        return (
            from_ragged(lengths, ids)
            if len(lengths) == len(words)
            else _encode_separately(tokenizer, words)
        )

    trimmed = pc.ascii_ltrim(segments, " ")
    is_word = pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False)
    non_word_ids = _encode_in_batches(
        partial(_encode_separately, tokenizer), segments.filter(~is_word)
    )
    indices = (
        np.where(is_word, len(non_word_ids) + is_word.cumsum(), (~is_word).cumsum()) - 1
    )
    return pa.concat_arrays(
        [non_word_ids, _encode_in_batches(encode_joined, trimmed.filter(is_word))]
    ).take(indices)


def _append(lists: pa.ListArray, value: int) -> pa.ListArray:
    lengths = lists.value_lengths().to_numpy()
    return from_ragged(
        lengths + 1, np.insert(lists.flatten().to_numpy(), np.cumsum(lengths), value)
    )
