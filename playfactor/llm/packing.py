"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

The histogram has at most ``capacity`` entries regardless of corpus size (Krell et al., "Efficient
sequence packing without cross-contamination", 2021). The plan maps the n-th chunk of each length to a slot,
and chunks are assigned to their slots by joining on length and rank.
"""

import bisect
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from playfactor.llm.batches import (
    lengths_to_offsets,
    from_bytes,
    positions_within_runs,
    iter_row_slices,
)
from playfactor.llm.frames import select_texts_with_id, with_running_total
from playfactor.llm.tokens import Vocabulary, cache_per_worker
from playfactor.runtime.session import create_local_dataframe

SEQUENCE_TOKENS = 2048


class Slots(NamedTuple):
    """Slot assignments for chunks of a given ``length`` with ranks in ``first_rank .. end_rank - 1``.

    Starting at ``first_sequence``, each consecutive sequence holds ``per_sequence`` chunks from ``first_offset`` on.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan best-fit decreasing bin packing from a histogram of chunk lengths.

    Identically packed sequences are handled as one range, so the cost depends on the number of distinct
    lengths rather than their counts. The plan uses as many sequences as packing chunks one at a time would.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"the length of every piece must be between 1 and {capacity}")
    plan = []
    ranges = [
        (capacity, 0, sum(histogram.values()))
    ]  # (free tokens, first sequence, sequence count), sorted ascending
    for length, num_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_chunks:
            free_tokens, first_sequence, num_sequences = ranges.pop(
                bisect.bisect_left(ranges, (length,))
            )
            per_sequence = min(free_tokens // length, num_chunks - rank)
            num_used = min(num_sequences, (num_chunks - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            rank += num_used * per_sequence
            bisect.insort(
                ranges, (free_tokens - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                bisect.insort(
                    ranges,
                    (free_tokens, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def split_into_chunks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``start`` is the chunk's token offset in the
    document and ``ids`` holds little-endian unsigned 32-bit integers. Only a document's last chunk can be
    partial. A null or empty text yields one chunk containing only ``end_id``. Duplicate rows are chunked
    separately, and rows with a null id are dropped.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: vocabulary.encoder(end_id)
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            ids = get_encoder()(batch["text"])
            token_counts = ids.value_lengths().to_numpy().astype(np.int64)
            chunk_counts = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = positions_within_runs(chunk_counts)
            lengths = np.minimum(capacity, token_counts[row_idx] - chunk_idx * capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": from_bytes(
                        ids.flatten().to_numpy().astype("<u4"),
                        4 * lengths_to_offsets(lengths),
                        pa.binary(),
                    ),
                }
            )

    return select_texts_with_id(docs).mapInArrow(
        encode_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_sequences(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a materialized table with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are ranked by a hash of
    ``doc_id`` and ``piece``, which mixes sources deterministically. Duplicate rows each get their own slot.
    """
    histogram = dict(chunks.groupBy("length").count().collect())
    schema = ", ".join(f"{name} bigint" for name in Slots._fields)
    slots = create_local_dataframe(
        chunks.sparkSession, plan_slots(histogram, capacity), schema
    )

    rows = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "doc_id", "piece", "length"
    )
    ranked = with_running_total(
        rows, "rank", lit(1), identity=["doc_id", "piece"], within=["length"]
    )
    return (
        ranked.join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence. Attention must reset at each offset."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
