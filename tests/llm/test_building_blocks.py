"""Tests for word hashing, cached tokenization, key bucketing, running totals, sampling and connected components."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from playfactor.llm import frames, token_blocks, tokens
from playfactor.llm.batches import iter_text_slices
from playfactor.llm.components import EDGE_SCHEMA, connected_components
from playfactor.llm.words import split_words
from playfactor.runtime.session import create_local_dataframe, temporary_settings

FRAGMENTS = [
    *" \n\t.,!'",
    "  ",
    "a",
    "The",
    "J",
    "̌",
    "é",
    " ",
    "Σ",
    "7",
    "'s",
    "\x00",
    "</w>",
]
FRAGMENTS += ["<|endoftext|>", "<|EndOfText|>"]
texts_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
    max_size=6,
)


@given(texts_strategy)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    result = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [text.encode().split() for text in texts]
    assert np.diff(result.bounds).tolist() == [len(text_words) for text_words in words]
    pairs = set(zip(itertools.chain(*words), result.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_slicing_never_splits_a_text():
    texts = ["a" * size for size in (3, 0, 50, 4, 4, 4, 0)]
    slices = [
        chunk.to_pylist()
        for chunk in iter_text_slices(
            [pa.array(texts), pa.array([], pa.string())], limit=10
        )
    ]
    assert slices == [texts[:2], texts[2:3], texts[3:5], texts[5:]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizers_with_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2_000)
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(name))
    encode = tokens.Vocabulary.load(tokens.tokenizer_file(name)).encoder(end_id=1)

    @given(texts_strategy)
    @settings(deadline=None, max_examples=300)
    def check_encoding(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected

    check_encoding()


@pytest.mark.parametrize("buckets", [1, 100, 10**7])
def test_scatter_buckets_every_record_by_key_for_any_block_size(buckets):
    records = np.random.default_rng(1).integers(-(2**63), 2**63, (3, 3_200))
    blocks = pa.table(token_blocks.scatter(0, records, 2, buckets))
    gathered = token_blocks.gather(blocks)
    assert sorted(gathered.T.tolist()) == sorted(records.T.tolist())

    unpacked_blocks = [
        token_blocks.gather(blocks.slice(i, 1)) for i in range(min(100, len(blocks)))
    ]
    assert np.array_equal(
        np.hstack(unpacked_blocks),
        gathered[:, : sum(block.shape[1] for block in unpacked_blocks)],
    )
    for block, bucket in zip(unpacked_blocks, blocks["bucket"].to_pylist()):
        assert token_blocks.scatter(1, block[:2], 2, buckets)["bucket"].to_pylist() == [
            bucket
        ]
    assert not len(token_blocks.scatter(0, records[:, :0], 2, buckets))


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(-(2**63), 2**63 - 1)
        | st.integers(2**62, 2**62 + 9),
        min_size=1,
    )
)
@settings(deadline=None)
def test_distinct_and_pack_round_trip_handle_full_int64_range(numbers):
    keys = np.array([numbers], np.int64)
    unique_keys, inverse_indices = token_blocks.distinct(keys)
    assert (
        unique_keys.tolist() == [sorted(set(numbers))]
        and unique_keys[0, inverse_indices].tolist() == numbers
    )
    for records in (keys, unique_keys):
        assert np.array_equal(
            token_blocks.unpack(pa.scalar(token_blocks.pack(records))), records
        )


def test_running_totals_are_contiguous_and_independent_of_partition_count(spark):
    df = spark.range(600).selectExpr(
        "id", "int(id % 3 > 0) AS team", "id % 7 + 1 AS weight"
    )

    def collect_totals():
        return sorted(
            frames.with_running_total(
                df, "before", col("weight"), ["id"], ["team"]
            ).collect()
        )

    totals = collect_totals()
    for team in (0, 1):
        ordered = sorted((row.before, row.weight) for row in totals if row.team == team)
        assert [offset for offset, _ in ordered] == [
            0,
            *itertools.accumulate(w for _, w in ordered),
        ][:-1]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 19}):
        assert collect_totals() == totals


def test_bounded_sample_has_expected_size_and_is_independent_of_partitioning(spark):
    df = spark.range(5_000).toDF("doc_id")
    sample = frames.bounded_sample(df, 50).collect()
    assert len(sample) == 50
    assert frames.bounded_sample(df.repartition(7), 50).collect() == sample
    assert frames.bounded_sample(df.limit(20), 50).count() == 20


@pytest.mark.parametrize("links_per_task", [1_000_000, 60])
def test_connected_components_of_chain_star_and_pair(spark, scratch, links_per_task):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(200, 260)),
        (-1, -2),
        (-2, -1),
        (500, 500),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA), scratch, links_per_task
    ).collect()
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys([*range(201, 260), 999], 200)
        | {-1: -2}
    )
    assert sorted(actual) == sorted(expected.items())
