"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document by its coordinate-value pairs. Two documents that collide in ``T`` coordinates must
   share a posting list outside their ``T - 1`` longest, so those are skipped and only the rest, the prefix,
   is merged (Li, Lu and Lu, ICDE 2008). This avoids comparisons on boilerplate and prunes most documents.
3. Compare likely neighbours first, which connects even a very large duplicate cluster in linear time.
4. Exhaustively search every prefix list that still spans multiple components, in tiles of bounded size.
   Collisions in the skipped lists are counted from the signatures, and the remaining candidates are verified
   against the full shingle sets. Heavily overlapping lists are merged and searched once.

Tasks emit only spanning edges; the full set of pairs in a cluster is never materialized.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    first,
    lit,
    nvl,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playfactor.llm.batches import iter_row_slices
from playfactor.llm.components import EDGE_SCHEMA, connected_components
from playfactor.llm.frames import (
    WIDE_ROW_WRITE_OPTIONS,
    select_texts_with_id,
    filter_by_ids,
    salted_join,
)
from playfactor.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    find_candidate_pairs,
    verify_candidate_pairs,
    compute_sketches,
)
from playfactor.operators.skew import HotKeys, skew_safe_join
from playfactor.runtime.limits import HOT_KEY_ROWS
from playfactor.runtime.parallel import task_count
from playfactor.runtime.scratch import Scratch
from playfactor.runtime.session import short_lived_shuffles

# A document with more shingles than this occupies multiple slots in a chunk.
_SHINGLES_PER_SLOT = 4_096

# Neighbour chunks are smaller by this factor: they only need to connect documents, not cover every pair.
_NEIGHBOUR_CAPACITY_FACTOR = 4

_TILE_KEY_COLUMNS = ["list", "low", "high"]


def mark_near_copies(
    docs: DataFrame,
    scratch: Scratch,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_size: int = 256,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    ``component_id`` is the smallest id in the connected component. A text that is null or has no words has no
    shingles and matches nothing. Duplicate rows are preserved, and rows with a null id are dropped. A task compares
    up to two chunks of about ``chunk_size`` documents at once; the chunk size does not affect the result.
    """
    texts = select_texts_with_id(docs)
    with short_lived_shuffles(scratch.spark):
        sketches = scratch.table(
            _build_sketches(texts, similarity, "set_key", "signature"),
            WIDE_ROW_WRITE_OPTIONS,
        )
        distinct_sets = scratch.table(
            sketches.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(
                F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
            ),
            WIDE_ROW_WRITE_OPTIONS,
        )
        prefixes = scratch.table(
            _build_prefixes(distinct_sets, similarity.collisions, scratch)
        )
        candidates = scratch.table(
            _build_sketches(
                filter_by_ids(texts, prefixes, "left_semi"),
                similarity,
                "low_bytes",
                "shingles",
            )
            .join(prefixes, "doc_id")
            .withColumn(
                "room", ceil(col("n_shingles") / _SHINGLES_PER_SLOT) / chunk_size
            )
            .filter("n_shingles > 0"),
            WIDE_ROW_WRITE_OPTIONS,
        )
        neighbour_edges = scratch.table(
            _find_duplicate_edges(
                _build_neighbour_tiles(candidates, scratch), similarity
            )
        )
        labelled = _with_components(
            candidates, connected_components(neighbour_edges, scratch)
        )
        remaining_edges = scratch.table(
            _find_duplicate_edges(
                _build_posting_list_tiles(labelled, similarity, scratch), similarity
            )
        )
        components = connected_components(
            neighbour_edges.unionByName(remaining_edges), scratch
        )

    set_components = _with_components(distinct_sets, components).select(
        "set_key", "component_id"
    )
    return (
        salted_join(
            sketches.drop("signature"), set_components, ["set_key"], "doc_id", "left"
        )
        .selectExpr("doc_id", "n_shingles", "nvl(component_id, doc_id) AS component_id")
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, scratch: Scratch, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its component, preserving all columns."""
    marked = mark_near_copies(docs, scratch, similarity)
    duplicates = (
        marked.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("NOT kept")
    )
    return filter_by_ids(docs, scratch.table(duplicates), "left_anti")


def _build_sketches(
    texts: DataFrame, similarity: SimilarityConfig, *columns: str
) -> DataFrame:
    full_schema = StructType.fromDDL(SKETCH_SCHEMA)
    schema = StructType(
        [full_schema[name] for name in ("doc_id", "n_shingles", *columns)]
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_sketches(batch, similarity).select(schema.names)
            for batch in iter_row_slices(batches)
        )

    return texts.mapInArrow(sketch_batches, schema)


def _build_prefixes(
    distinct_sets: DataFrame, min_collisions: int, scratch: Scratch
) -> DataFrame:
    """Return the ``prefix`` posting lists, shortest first, of each document with enough shared coordinates.

    ``longest`` is the length of the last list, and ``leader`` is the smallest document id across the lists.
    """
    postings = distinct_sets.select("doc_id", explode("signature").alias("list"))
    shared_lists = scratch.table(
        postings.groupBy("list")
        .agg(count("*").alias("row_count"), F.min("doc_id").alias("leader"))
        .filter("row_count > 1")
    )
    hot_keys = HotKeys.from_counts(shared_lists, "list", HOT_KEY_ROWS.of(scratch.spark))
    return (
        hot_keys.join(postings, shared_lists.hint("merge"), "list")
        .groupBy("doc_id")
        .agg(collect_list(struct("row_count", "list", "leader")).alias("lists"))
        .filter(size("lists") >= min_collisions)
        .select(
            "doc_id",
            F.slice(sort_array("lists"), 1, size("lists") - min_collisions + 1).alias(
                "lists"
            ),
        )
        .selectExpr(
            "doc_id",
            "lists.list AS prefix",
            "array_max(lists.row_count) AS longest",
            "array_min(lists.leader) AS leader",
        )
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _build_neighbour_tiles(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Group documents by ``leader`` and hash-partition each group into chunks.

    Documents in long posting lists are also grouped by their longest prefix list, so that the chunks overlap.
    """
    weight = col("room") * _NEIGHBOUR_CAPACITY_FACTOR
    long_list_keys = when(
        col("longest") * weight > 1, array(element_at("prefix", -1))
    ).otherwise(array())
    exploded = candidates.withColumn(
        "list", explode(array_append(long_list_keys, col("leader")))
    )
    oversized_lists = (
        exploded.groupBy("list")
        .agg(ceil(F.sum(weight)).alias("chunks"))
        .filter("chunks > 1")
    )
    chunk = pmod(xxhash64("list", "doc_id"), nvl("chunks", lit(1)))
    return skew_safe_join(
        exploded, {"list": scratch.table(oversized_lists)}, "left"
    ).withColumns(
        {
            "low": chunk,
            "high": chunk,
            "component_id": col("doc_id"),
            "earlier": F.slice("prefix", 1, 0),
        }
    )


def _find_unresolved_lists(postings: DataFrame) -> DataFrame:
    """Find the posting lists that span multiple components.

    ``main_id`` is the largest component, ``own`` is its chunk count, and ``rest`` is the chunk count of the others.
    Lists with identical members, which are common among similar documents, are deduplicated to the earliest.
    """
    sums = [F.sum(name).alias(name) for name in ("room", "place", "members")]
    return (
        postings.withColumn("members", xxhash64("doc_id").cast("decimal(20, 0)"))
        .groupBy("list", "component_id")
        .agg(*sums)
        .groupBy("list")
        .agg(
            *sums,
            expr("max(struct(room, component_id)) AS main"),
            expr("count(*) AS components"),
        )
        .filter("components > 1")
        .groupBy("members", col("main.component_id").alias("main_id"))
        .agg(
            expr(
                "min(struct(place, list, ceil(main.room) AS own, ceil(room - main.room) AS rest)) AS earliest"
            )
        )
        .select("main_id", "earliest.list", "earliest.own", "earliest.rest")
    )


def _merge_posting_lists(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge unresolved lists that share a ``main_id`` wherever this reduces the number of tile assignments.

    A cluster of similar documents appears in dozens of lists and would otherwise be tiled once per list. The merged
    list covers all their pairs and is not in any document's prefix, so no pair is deferred to an earlier list.
    """
    columns = ["list", "doc_id", "component_id", "main_id", "own", "rest"]
    distinct_members = scratch.table(
        members.groupBy("main_id", "doc_id", "component_id").agg(
            expr("max(room) AS room"),
            expr("sum(if(component_id = main_id, rest, rest + own - 1)) AS seats"),
        )
    )
    merged_lists = scratch.table(
        distinct_members.groupBy("main_id")
        .agg(
            expr("ceil(sum(if(component_id = main_id, room, 0))) AS own"),
            expr("ceil(sum(if(component_id = main_id, 0, room))) AS rest"),
            expr("count(*) AS documents"),
            expr("count_if(component_id != main_id) AS others"),
            expr("sum(seats) AS seats"),
        )
        .filter("documents * rest + others * (own - 1) < seats")
        .select("main_id", "own", "rest")
    )
    merged_members = skew_safe_join(
        distinct_members, {"main_id": merged_lists}
    ).withColumn("list", xxhash64("main_id"))
    return (
        skew_safe_join(members, {"main_id": merged_lists}, "left_anti")
        .select(columns)
        .unionByName(merged_members.select(columns))
    )


def _build_posting_list_tiles(
    candidates: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Build tiles for prefix lists that span multiple components, keeping only documents in a candidate pair.

    A list's largest component is chunked separately from the other documents. A tile pairs two chunks, at
    least one from outside that component, which avoids comparisons within it.
    """
    exploded_prefix = posexplode("prefix").alias("place", "list")
    postings = scratch.table(
        candidates.select("doc_id", "component_id", "room", exploded_prefix)
    )
    tile_assignments = (
        _merge_posting_lists(
            skew_safe_join(
                postings, {"list": scratch.table(_find_unresolved_lists(postings))}
            ),
            scratch,
        )
        .selectExpr(
            "list",
            "doc_id",
            "if(component_id = main_id, rest + pmod(xxhash64(doc_id), own), pmod(xxhash64(doc_id), rest)) AS chunk",
            "explode(sequence(0, if(component_id = main_id, rest, rest + own) - 1)) AS other",
        )
        .filter("chunk != other")
        .selectExpr(
            "list",
            "least(chunk, other) AS low",
            "greatest(chunk, other) AS high",
            "doc_id",
        )
    )

    def join_sketches(assignments: DataFrame) -> DataFrame:
        earlier_lists = expr(
            "slice(prefix, 1, greatest(int(array_position(prefix, list)) - 1, 0))"
        )
        return assignments.join(candidates.hint("merge"), "doc_id").withColumn(
            "earlier", earlier_lists
        )

    threshold_pct = similarity.percent
    min_collisions = similarity.collisions

    def filter_candidates(tile: pa.Table) -> pa.Table:
        pair_mask = find_candidate_pairs(tile, threshold_pct, min_collisions)
        return tile.select([*_TILE_KEY_COLUMNS, "doc_id"]).filter(
            pair_mask.any(axis=0) | pair_mask.any(axis=1)
        )

    return join_sketches(
        _by_tile(join_sketches(tile_assignments)).applyInArrow(
            filter_candidates, "list long, low long, high long, doc_id long"
        )
    )


def _by_tile(tiles: DataFrame, *more_columns: str) -> GroupedData:
    columns = [
        *_TILE_KEY_COLUMNS,
        "doc_id",
        "component_id",
        "n_shingles",
        "earlier",
        "low_bytes",
        *more_columns,
    ]
    return (
        tiles.select(columns)
        .repartition(task_count(tiles.sparkSession), *_TILE_KEY_COLUMNS)
        .groupBy(_TILE_KEY_COLUMNS)
    )


def _find_duplicate_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    threshold_pct = similarity.percent
    min_collisions = similarity.collisions

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = list(
            verify_candidate_pairs(
                tile,
                find_candidate_pairs(tile, threshold_pct, min_collisions),
                threshold_pct,
            )
        )
        return pa.table(
            [
                pa.array([edge[endpoint] for edge in edges], pa.int64())
                for endpoint in (0, 1)
            ],
            ["doc_id", "other_id"],
        )

    return _by_tile(tiles, "shingles").applyInArrow(find_tile_edges, EDGE_SCHEMA)
