"""Tests that the recursive BPE query matches tiktoken's encoding and that decoding is lossless."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.errors import PythonException

from playfactor.llm import queries
from playfactor.llm.byte_bpe import WORD_PATTERN, BytePairCodec
from playfactor.llm.tokens import tokenizer_file
from playfactor.runtime.session import create_local_dataframe
from tests.llm import corpora


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(tokenizer_file(queries.BYTE_RANKS))


def build_tiktoken_encoder(codec):
    ranks = dict(
        zip(
            codec.vocabulary["bytes"].to_pylist(), codec.vocabulary["token"].to_pylist()
        )
    )
    return tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_round_trip_query_hashes_match_tiktoken(small, small_texts, codec):
    encode = build_tiktoken_encoder(codec)
    expected = []
    for doc_id, text in sorted(small_texts.items()):
        hashes = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, encode(text))), text)
        )
        expected.append((doc_id, len(encode(text)), *hashes))
    assert (
        sorted(queries.byte_pair_round_trip(small.spark, small.folder).collect())
        == expected
    )


def test_round_trips_edge_case_and_random_texts(spark, codec):
    rng = random.Random(4)
    fragments = [*" \n\t\r.,!'-aeSé東7\x00\x1c\x85  ́😀", "  ", "'ll", "'s", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)]
    texts += [
        "".join(rng.choices("abcdefgh", k=size)) for size in (127, 128, 129, 20_000)
    ] + [" " * 999 + "a"]
    docs = corpora.documents(
        spark, corpora.EDGE_CASE_TEXTS + list(enumerate(texts, 100))
    )

    encode = build_tiktoken_encoder(codec)
    rows = codec.round_trip(docs).collect()
    assert [row.text for row in rows] == [row.text for row in docs.collect()]
    for row in rows:
        assert (row.ids, row.decoded) == (
            encode(row.text or ""),
            (row.text or "").encode(),
        )
    assert codec.decode(codec.encode(docs)).collect() == rows


def test_encode_handles_shuffled_ranks_and_unreachable_tokens(spark):
    rng = random.Random(6)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    codec = BytePairCodec(
        {
            token: rank
            for rank, token in enumerate([bytes([n]) for n in range(256)] + tokens)
        }
    )
    texts = [
        "".join(rng.choices("ab", k=rng.choice([3, 6, 20, 200]))) for _ in range(200)
    ]
    encode = build_tiktoken_encoder(codec)
    assert all(
        r.ids == encode(r.text)
        for r in codec.encode(corpora.documents(spark, [*enumerate(texts)])).collect()
    )


def test_decode_handles_null_and_long_arrays_and_rejects_unknown_ids(spark, codec):
    ids = build_tiktoken_encoder(codec)(" one two three")
    ids_df = create_local_dataframe(
        spark, [[None], [[]], [ids * 100_000], [ids]], "ids array<bigint>"
    ).coalesce(1)
    decoded = [row.decoded for row in codec.decode(ids_df).select("decoded").collect()]
    assert decoded == [b"", b"", b" one two three" * 100_000, b" one two three"]
    with pytest.raises(PythonException, match="unknown token id"):
        codec.decode(
            create_local_dataframe(spark, [[[99_999]]], "ids array<int>")
        ).collect()


def test_handles_empty_input_and_rejects_incomplete_vocabulary(no_docs, codec):
    assert codec.round_trip(no_docs).collect() == []
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
