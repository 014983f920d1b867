"""Packing from a length histogram matches per-chunk best-fit decreasing and preserves every token."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playfactor.llm import packing, queries
from tests.llm import corpora


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


def check_and_compute_loads(placements):
    """Return sorted token counts per sequence from ``(sequence, offset, length)``; assert contiguous IDs and offsets."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


def expected_pieces(texts, library_ids, capacity):
    for doc_id, text in texts:
        token_ids = np.array([*library_ids(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, len(
                token_ids[start : start + capacity]
            ), token_ids[start : start + capacity].tobytes()


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None)
def test_plan_matches_best_fit_decreasing(lengths):
    placements = []
    for slots in packing.plan_slots(Counter(lengths), 20):
        for rank_offset in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(rank_offset, slots.per_sequence)
            placements.append(
                (
                    slots.first_sequence + sequence_index,
                    slots.first_offset + slot_index * slots.length,
                    slots.length,
                )
            )
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert check_and_compute_loads(placements) == best_fit_loads(lengths, 20)


def test_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(
            packing.plan_slots(
                {length: 10**9 + length**2 for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.plan_slots({9: 1}, 8)


def test_pack_documents_assigns_every_chunk(small, small_texts, library_ids):
    rows = queries.pack_documents(small.spark, small.folder).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(small_texts.items(), library_ids, 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert check_and_compute_loads(placements) == best_fit_loads(
        [row.length for row in rows], 2048
    )


def test_packs_edge_cases_and_skewed_lengths(spark, vocabulary, library_ids, scratch):
    texts = (
        corpora.EDGE_CASE_TEXTS
        + [(100 + n, "a tie") for n in range(300)]
        + [(98, "a " * 255), (99, "a " * 256)]
    )
    chunks_df = scratch.table(
        packing.split_into_chunks(
            corpora.documents(spark, texts), vocabulary, 0, capacity=256
        )
    )
    assigned_df = scratch.table(
        packing.assign_sequences(
            chunks_df.selectExpr("*", "1 AS rank", "1 AS offset"), capacity=256
        )
    )
    rows = assigned_df.collect()
    assert sorted(row[:5] for row in rows) == sorted(
        expected_pieces(corpora.clean_documents(texts), library_ids, 256)
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert check_and_compute_loads(placements) == best_fit_loads(
        [row.length for row in rows], 256
    )

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(assigned_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_input_returns_no_sequences(no_docs, vocabulary):
    assert (
        packing.assemble_sequences(
            packing.assign_sequences(packing.split_into_chunks(no_docs, vocabulary, 0))
        ).collect()
        == []
    )
