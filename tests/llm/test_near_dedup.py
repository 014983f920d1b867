"""The inverted-index join finds the same connected components as an all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from playfactor.llm import near_dedup
from playfactor.llm.minhash import SimilarityConfig, compute_sketches
from playfactor.llm.near_dedup import drop_near_duplicates, mark_near_copies
from tests.llm import corpora
from tests.llm.corpora import replace_words, generate_text


def shingles(text):
    words = corpora.split_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_dedup(rows, percent):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in corpora.clean_documents(rows)
    ]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(shingle_sets, 2):
        if (
            shingles_a
            and components[a] is not components[b]
            and 100 * len(shingles_a & shingles_b)
            >= percent * len(shingles_a | shingles_b)
        ):
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return sorted(
        (
            doc_id,
            len(doc_shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, doc_shingles in shingle_sets
    )


def make_near_duplicate_corpus():
    """Build a large cluster near the threshold, a chain, pairs on either side of it, duplicates and boilerplate."""
    rng, texts = random.Random(2), []
    texts += [
        replace_words(
            generate_text(0, 150), rng.sample(range(150), rng.randint(1, 4)), n
        )
        for n in range(70)
    ]
    texts += [
        replace_words(generate_text(1, 100), list(range(5, 5 + 10 * step, 10)))
        for step in range(9)
    ]
    for seed, num_shared in enumerate([83, 84, 85, 86], 2):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: num_shared + 4])]
    texts += [
        generate_text(7),
        generate_text(7).replace(" ", "\n"),
        generate_text(7).replace("the", "THE"),
    ]
    texts += [f"{generate_text(100 + n, 25)} {generate_text(8, 80)}" for n in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_matches_brute_force_on_edge_cases_and_duplicate_clusters(spark, scratch):
    rows = (
        corpora.EDGE_CASE_TEXTS
        + [(11, replace_words(generate_text(9, 30_000), [7, 20_000]))]
        + make_near_duplicate_corpus()
    )
    marked_df = mark_near_copies(
        corpora.documents(spark, rows), scratch, SimilarityConfig(percent=85)
    )
    assert sorted(marked_df.collect()) == brute_force_near_dedup(rows, 85)


def test_chunked_posting_lists_preserve_components(spark, scratch, as_large_data):
    marked_df = mark_near_copies(
        corpora.documents(spark, make_near_duplicate_corpus()),
        scratch,
        SimilarityConfig(percent=85),
        chunk_size=16,
    )
    assert sorted(marked_df.collect()) == brute_force_near_dedup(
        make_near_duplicate_corpus(), 85
    )


def test_tile_row_count_is_linear_in_cluster_size(spark, scratch, monkeypatch):
    rows = [
        (n, replace_words(generate_text(0, 200), [n % 200], n)) for n in range(1_200)
    ] + [(2_000, generate_text(1)), (None, generate_text(1))]
    tile_row_counts = []
    original_by_tile = near_dedup._by_tile

    def spy_by_tile(tiles, *columns):
        tile_row_counts.append(tiles.count())
        return original_by_tile(tiles, *columns)

    monkeypatch.setattr(near_dedup, "_by_tile", spy_by_tile)
    docs_df = corpora.documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, scratch)
    assert deduplicated_df.columns == docs_df.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {0, 2_000, None}
    assert sum(tile_row_counts) <= 3 * len(rows)


def test_component_spanning_many_posting_lists_is_tiled_once(
    spark, scratch, monkeypatch
):
    candidates_df = spark.range(200).selectExpr(
        "id AS doc_id",
        "IF(id < 190, 0, id) AS component_id",
        "1D / 64 AS room",
        "array_remove(sequence(1L, 30L), id % 30 + 1) AS prefix",
        "100L AS n_shingles",
        "binary('') AS low_bytes",
    )
    tile_rows = []
    original_by_tile = near_dedup._by_tile
    monkeypatch.setattr(
        near_dedup,
        "_by_tile",
        lambda tiles: tile_rows.extend(tiles.collect()) or original_by_tile(tiles),
    )
    near_dedup._build_posting_list_tiles(candidates_df, SimilarityConfig(), scratch)

    assert len(tile_rows) == 190 + 10 * 3
    tiles_by_doc = [
        {(row.list, row.low, row.high) for row in tile_rows if row.doc_id == doc_id}
        for doc_id in range(200)
    ]
    assert all(
        tiles_a & tiles_b for tiles_a in tiles_by_doc[190:] for tiles_b in tiles_by_doc
    )


def test_empty_input_returns_no_components(no_docs, scratch):
    marked_df = mark_near_copies(no_docs, scratch)
    assert marked_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert marked_df.collect() == []


def test_minhash_collisions_are_binomial_and_exceed_match_threshold():
    config, texts = SimilarityConfig(percent=85), []
    for seed in range(400):
        words = [f"{seed}.{position}" for position in range(24)]
        texts += [" ".join(words), " ".join(words[:21])]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    signatures = np.array(compute_sketches(batch, config)["signature"].to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.85, abs=0.7)
    assert collisions.std() == pytest.approx((128 * 0.85 * 0.15) ** 0.5, rel=0.15)
    assert collisions.min() > config.collisions > 80
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(percent=5)
