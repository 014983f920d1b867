"""A corpus stored as blocks of about a million tokens, with block-level group-by and join operations.

Shuffling one row per token would take ten times the size of the text. Instead, each block deduplicates its
keys, which avoids hot keys, and sends a single payload to each hash bucket. Keys and values are matrices
of 64-bit integers with one column per record.

The bucket count grows with the corpus, so payloads can shrink to a single key. Large payloads are compressed
individually; small ones are uncompressed slices of one array, which keeps the per-key cost bounded at any scale.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from playfactor.kernels.arrow import from_matrix
from playfactor.llm.batches import as_bytes, lengths_to_offsets, from_bytes
from playfactor.llm.words import HASH_INCREMENT, mix64

BLOCK_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, training array<boolean>, symbols binary, places binary"
_PAYLOAD_SCHEMA = "block bigint, bucket bigint, records bigint, parcel binary"

_TABLE_ROWS_PER_SCATTER = 1 << 20

# Payloads with fewer records than this are not worth the compression overhead.
_MIN_COMPRESSION_SIZE = 32


class Block(NamedTuple):
    """A batch of whole documents: their ids, lengths, training-set flags and concatenated tokens."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    training: np.ndarray
    tokens: np.ndarray

    def to_row(self) -> pa.RecordBatch:
        """Serialize the block as a single row matching ``BLOCK_SCHEMA``."""
        symbols, indices = _unique_with_inverse(self.tokens)
        doc_columns = {
            name: from_matrix(values[None])
            for name, values in zip(self._fields[:3], self)
        }
        return pa.record_batch(
            {
                **doc_columns,
                "symbols": [pack(symbols[None])],
                "places": [pack(indices[None])],
            }
        )

    @classmethod
    def from_row(cls, rows: pa.RecordBatch | pa.Table, index: int = 0) -> "Block":
        """Deserialize a block from a row produced by ``to_row``."""
        doc_columns = (
            rows[name][index].values.to_numpy(zero_copy_only=False)
            for name in cls._fields[:3]
        )
        symbols, indices = (
            unpack(rows[name][index])[0] for name in ("symbols", "places")
        )
        return cls(*doc_columns, symbols.take(indices))


# Extracts a block's keys, including duplicates.
KeyExtractor = Callable[[Block], np.ndarray]


def pack(records: np.ndarray) -> bytes:
    """Compress a matrix as byte planes, delta-encoding the first row if it is non-decreasing."""
    records = np.array(records, "<i8", order="C")
    is_sorted = bool((records[0, 1:] >= records[0, :-1]).all())
    if is_sorted:
        records[0] = np.diff(records[0], prepend=0)
    byte_width = max(1, (int(records.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    planes = (
        records.view(np.uint8)
        .reshape(*records.shape, 8)[:, :, :byte_width]
        .transpose(0, 2, 1)
    )
    return bytes([len(records), is_sorted, byte_width]) + zstandard.compress(
        planes.ravel(), 1
    )


def unpack(payload: pa.BinaryScalar) -> np.ndarray:
    """Decompress a matrix produced by ``pack``."""
    data = payload.as_py()
    planes = np.frombuffer(zstandard.decompress(data[3:]), np.uint8).reshape(
        data[0], data[2], -1
    )
    records = np.zeros((data[0], planes.shape[2]), "<i8")
    for byte in range(data[2]):
        records.view(np.uint8)[:, byte::8] = planes[:, byte]
    if data[1]:
        records[0] = np.cumsum(records[0])
    return records


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of ``keys`` and the inverse indices that reconstruct the input.

    Single-row keys may have any value; the parts of a composite key must be small and non-negative.
    """
    codes = keys[0]
    for part in keys[1:]:
        radix = int(part.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 2**63:
            codes = _unique_with_inverse(codes)[1]
        codes = codes * radix + part
    unique_codes, inverse = _unique_with_inverse(codes)
    if len(keys) == 1:
        return unique_codes[None], inverse
    unique_indices = np.empty(len(unique_codes), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return keys.take(unique_indices, axis=1), inverse


def scatter(
    block_id: int, records: np.ndarray, key_width: int, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a block's records into one payload per bucket, keyed on the first ``key_width`` rows."""
    order, bucket_ids = _sort_by_bucket(records[:key_width], num_buckets)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    lengths = np.diff(starts, append=len(order))
    columns = [
        np.full(len(starts), block_id),
        bucket_ids[starts],
        lengths,
        _pack_runs(records.take(order, axis=1), lengths),
    ]
    return pa.record_batch(columns, ["block", "bucket", "records", "parcel"])


def gather(payloads: pa.Table) -> np.ndarray:
    """Decode one or more payloads and concatenate their records in order."""
    lengths = payloads["records"].to_numpy()
    is_uncompressed = lengths < _MIN_COMPRESSION_SIZE
    unpacked = [
        unpack(payload) for payload in payloads["parcel"].filter(~is_uncompressed)
    ]
    if not is_uncompressed.any():
        return np.hstack(unpacked)
    raw_values = as_bytes(payloads["parcel"].filter(is_uncompressed).combine_chunks())[
        0
    ].view("<i8")
    combined = np.hstack(
        [*unpacked, raw_values.reshape(lengths[is_uncompressed].sum(), -1).T]
    )
    records = np.empty_like(combined)
    records[:, np.argsort(np.repeat(is_uncompressed, lengths), kind="stable")] = (
        combined
    )
    return records


def count_keys(
    blocks: DataFrame,
    key_extractor: KeyExtractor,
    key_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Count occurrences of each key across all blocks, returning one row per key with ``key_columns`` and ``count``."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in _iter_blocks(batches):
            keys, inverse = distinct(key_extractor(block))
            yield scatter(
                block_id,
                np.vstack([keys, np.bincount(inverse)]),
                len(keys),
                num_buckets,
            )

    def merge_counts(payloads: pa.Table) -> pa.Table:
        records = gather(payloads)
        keys, inverse = distinct(records[:-1])
        counts = np.zeros(keys.shape[1], np.int64)
        np.add.at(counts, inverse, records[-1])
        return pa.table([*keys, counts], [*key_columns, "count"])

    schema = ", ".join(f"{name} bigint" for name in (*key_columns, "count"))
    return (
        blocks.mapInArrow(emit_partial_counts, _PAYLOAD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_counts, schema)
    )


class Lookup(NamedTuple):
    """A left join of each block's keys against a lookup table with unique keys. The join key has ``width`` parts."""

    keys_of: KeyExtractor
    width: int
    buckets: int

    def replies(self, blocks: DataFrame, table: DataFrame) -> DataFrame:
        """Return payloads of looked-up values per ``block``. The table's columns are the key parts, then 64-bit values."""
        key_extractor, key_width, num_buckets = self
        num_columns = len(table.columns)

        def scatter_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in _iter_blocks(batches):
                yield scatter(
                    block_id, distinct(key_extractor(block))[0], key_width, num_buckets
                )

        def scatter_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in batch_by_size(batches, len, _TABLE_ROWS_PER_SCATTER):
                records = np.stack(
                    [
                        column.to_numpy().view(np.int64)
                        for column in pa.concat_batches(group).columns
                    ]
                )
                yield scatter(
                    -1,
                    records.take(_stable_argsort(records[0]), axis=1),
                    key_width,
                    num_buckets,
                )

        def join_bucket(requests: pa.Table, entries: pa.Table) -> pa.Table:
            if not len(requests):
                return requests
            request_keys = gather(requests)
            entry_records = (
                gather(entries)
                if len(entries)
                else np.empty((num_columns, 0), np.int64)
            )
            keys, inverse = distinct(
                np.hstack([request_keys, entry_records[:key_width]])
            )
            request_indices, entry_indices = np.split(inverse, [request_keys.shape[1]])
            values = np.zeros((num_columns - key_width, keys.shape[1]), np.int64)
            values[:, entry_indices] = entry_records[key_width:]
            payloads = _pack_runs(
                values.take(request_indices, axis=1), requests["records"].to_numpy()
            )
            return requests.drop_columns("parcel").append_column("parcel", payloads)

        requests = blocks.mapInArrow(scatter_requests, _PAYLOAD_SCHEMA)
        entries = table.mapInArrow(scatter_entries, _PAYLOAD_SCHEMA)
        return (
            requests.groupBy("bucket")
            .cogroup(entries.groupBy("bucket"))
            .applyInArrow(join_bucket, _PAYLOAD_SCHEMA)
        )

    def values(self, block: Block, replies: pa.Table) -> np.ndarray:
        """Decode a block's replies into values aligned with its keys. Unmatched keys get all zeros."""
        keys, inverse = distinct(self.keys_of(block))
        bucketed_values = gather(replies.sort_by("bucket"))
        values = np.empty_like(bucketed_values)
        values[:, _sort_by_bucket(keys, self.buckets)[0]] = bucketed_values
        return values.take(inverse, axis=1)


def batch_by_size(
    items: Iterator, size_fn: Callable, target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``values``.

    A direct sort is several times faster than argsort, so each value's high bits are sorted with its index
    packed into the low bits. If that truncates the values, a final pass corrects the few resulting ties.
    """
    index_bits = len(values).bit_length()
    unsigned = (values - values.min(initial=0)).view(np.uint64)
    dropped_bits = max(0, int(unsigned.max(initial=0)).bit_length() + index_bits - 64)
    sort_keys = unsigned >> dropped_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    sort_keys.sort()
    order = (sort_keys & (1 << index_bits) - 1).view(np.int64)
    return (
        order.take(np.argsort(values.take(order), kind="stable"))
        if dropped_bits
        else order
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit values and the inverse indices that reconstruct the input."""
    order = _stable_argsort(values)
    sorted_values = values.take(order)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_values.compress(is_first), inverse


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            yield block_id, Block.from_row(batch, index)


def _sort_by_bucket(
    keys: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the keys by hash bucket, and the sorted bucket ids."""
    hashes = np.zeros(keys.shape[1], np.uint64)
    for part in keys:
        hashes = mix64(hashes + part.astype(np.uint64) * HASH_INCREMENT)
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order].astype(np.int64)


def _pack_runs(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split records into consecutive runs of the given lengths and serialize each run as one payload."""
    offsets = lengths_to_offsets(lengths)
    should_compress = lengths >= _MIN_COMPRESSION_SIZE
    uncompressed = from_bytes(
        np.asarray(records.T, "<i8").ravel(), 8 * len(records) * offsets, pa.binary()
    )
    compressed = [
        pack(records[:, offsets[run] : offsets[run + 1]])
        for run in np.flatnonzero(should_compress)
    ]
    return pc.replace_with_mask(
        uncompressed, pa.array(should_compress), pa.array(compressed, pa.binary())
    )
