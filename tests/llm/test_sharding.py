"""Shards are balanced, cut few edges, and have contiguous slot numbers."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from playfactor.llm import queries, sharding
from playfactor.llm.sharding import assign_shards
from playfactor.runtime.session import create_local_dataframe
from tests.llm import corpora

LINKS = "doc_id bigint, neighbour bigint"


def shard_sizes(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]


def test_shard_documents_balances_bytes_and_colocates_duplicates(medium):
    texts = dict(
        queries.read(medium.spark, medium.folder).select("doc_id", "text").collect()
    )
    rows = queries.shard_documents(medium.spark, medium.folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = shard_sizes(rows, 16)
    assert max(sizes) < 1.05 * min(sizes)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_label_propagation_finds_communities_within_capacity(spark, scratch):
    rng = random.Random(3)
    edges = [
        (node, rng.randrange(20) * 40 + node % 40)
        for node in range(800)
        for _ in range(5)
    ]
    sizes_df = spark.range(800).selectExpr("id AS doc_id", "10 AS size")
    rows = assign_shards(
        sizes_df,
        create_local_dataframe(spark, edges, LINKS),
        scratch,
        shards=4,
        slack=0.05,
        rounds=5,
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert max(shard_sizes(rows, 4)) <= 1.05 * 2_000
    # Without label propagation, about three quarters of the edges would be cut.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.2 * len(edges)


def test_oversized_component_fills_one_shard_and_overflows(spark, scratch):
    sizes_df = spark.range(3_000).selectExpr("id AS doc_id", "1 AS size")
    edges = [
        *((0, leaf) for leaf in range(1_000)),
        (5, None),
        (None, None),
        (7, 99_999),
        (0, 1),
    ]
    rows = assign_shards(
        sizes_df, create_local_dataframe(spark, edges, LINKS), scratch, shards=8
    ).collect()
    assert len(rows) == 3_000
    assert 370 <= min(shard_sizes(rows, 8)) <= max(shard_sizes(rows, 8)) <= 1.01 * 375
    assert max(Counter(row.shard for row in rows if row.doc_id < 1_000).values()) > 330


def test_full_shards_swap_documents_without_exceeding_capacity():
    def make_move_group(shard, target, priority, size):
        return Row(shard=shard, target=target, priority=priority, size=size)

    move_groups = [
        make_move_group(0, None, None, 70),
        make_move_group(0, 1, 9, 20),
        make_move_group(0, 1, 3, 10),
        make_move_group(1, None, None, 80),
        make_move_group(1, 0, 1, 20),
    ]
    assert sharding.compute_admission_thresholds(
        move_groups, shards=2, capacity=100
    ) == [0, 4]


def test_edge_case_rows_are_assigned_once_per_id_and_written_with_their_slots(
    odd_docs, scratch, tmp_path
):
    text_stats_df = scratch.table(sharding.measure_texts(odd_docs))
    assignment_df = scratch.table(
        assign_shards(
            text_stats_df,
            sharding.build_star_edges(text_stats_df, "digest"),
            scratch,
            shards=3,
        )
    )
    expected = Counter()
    for doc_id, text in corpora.clean_documents(corpora.EDGE_CASE_TEXTS):
        expected[doc_id] += len(text.encode()) + 1
    rows = assignment_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    assert sum(shard_sizes(rows, 3)) == expected.total()

    sharding.write_shards(odd_docs, assignment_df, str(tmp_path / "shards"))
    written_rows = (
        odd_docs.sparkSession.read.parquet(str(tmp_path / "shards"))
        .select("doc_id", "shard", "slot")
        .collect()
    )
    assert len(written_rows) == len(corpora.clean_documents(corpora.EDGE_CASE_TEXTS))
    assert set(written_rows) == {(row.doc_id, row.shard, row.slot) for row in rows}


def test_empty_input_returns_no_assignments(no_docs, scratch):
    text_stats_df = sharding.measure_texts(no_docs)
    assignment_df = assign_shards(
        text_stats_df, sharding.build_star_edges(text_stats_df, "digest"), scratch
    )
    assert assignment_df.columns == ["doc_id", "size", "shard", "slot"]
    assert assignment_df.collect() == []
    with pytest.raises(ValueError):
        assign_shards(text_stats_df, text_stats_df, scratch, shards=0)
