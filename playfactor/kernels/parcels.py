"""Per-block task functions for the shuffle-based solver.

Histories and vectors are shuffled as ``(block, parcel)`` rows, where ``parcel`` is a binary payload holding a
small serialized Arrow table. Spark then sorts and converts one row per thousands of vectors, not every element.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playfactor.kernels.arrow import (
    ArrowColumn,
    from_matrix,
    from_ragged,
    slice_batches,
    to_matrix,
    to_pairs,
    to_ragged,
)
from playfactor.kernels.least_squares import Histories, Objective

# Constants for a multiplicative integer hash that can also be computed in SQL without overflow.
HASH_FACTOR, HASH_PRIME = 1_103_515_245, 2**31 - 1

_PAYLOAD_BYTES = 1 << 19

# Use a dense array for id lookups if it needs at most this many slots per vector.
_MAX_SLOTS_PER_ID = 32

_PAYLOAD_SCHEMA = pa.schema({"block": pa.int32(), "parcel": pa.binary()})

_HISTORY_FIELDS = ["partner", "weight", "repeats"]


def get_block_ids(ids: np.ndarray, num_blocks: int) -> np.ndarray:
    """Hash each id to the block that solves and stores its vector."""
    return ids.astype(np.int64) % HASH_PRIME * HASH_FACTOR % HASH_PRIME % num_blocks


def pack(
    block: int, content: pa.RecordBatch, compression: str | None = None
) -> pa.RecordBatch:
    """Serialize ``content`` into a single ``(block, parcel)`` row."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, content.schema, options=options) as writer:
        writer.write_batch(content)
    return pa.record_batch([[block], [sink.getvalue().to_pybytes()]], _PAYLOAD_SCHEMA)


def unpack(payloads: ArrowColumn) -> Iterator[pa.RecordBatch]:
    """Lazily deserialize each non-null payload into a record batch."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for payload in payloads:
        if payload.is_valid:
            yield pa.ipc.open_stream(
                payload.as_buffer(), options=options
            ).read_next_batch()


def pack_by_block(
    batch: pa.RecordBatch, compression: str | None = "zstd"
) -> Iterator[pa.RecordBatch]:
    """Group rows by ``block`` and serialize the remaining columns into one payload per block."""
    batch = batch.sort_by("block")
    blocks, starts, sizes = np.unique(
        batch["block"].to_numpy(), return_index=True, return_counts=True
    )
    content = batch.drop_columns("block")
    return (
        pack(block, content.slice(start, size), compression)
        for block, start, size in zip(blocks, starts, sizes)
    )


def pack_histories(block: int, pairs: pa.Table) -> pa.Table:
    """Serialize the ``history`` of each ``id``: its positive pairs, sorted for a deterministic summation order."""
    pairs = pairs.combine_chunks().sort_by(
        [("id", "ascending"), ("partner", "ascending")]
    )
    ends = pc.run_end_encode(pairs["id"].combine_chunks()).run_ends.to_numpy()
    is_positive = pairs["repeats"].to_numpy() > 0
    entries = pa.StructArray.from_arrays(
        [pairs[name].combine_chunks() for name in _HISTORY_FIELDS], _HISTORY_FIELDS
    ).filter(is_positive)
    histories = from_ragged(np.diff(is_positive.cumsum()[ends - 1], prepend=0), entries)
    owners = (
        pairs.drop_columns(_HISTORY_FIELDS)
        .take(ends - 1)
        .append_column("history", histories)
    )
    return pa.Table.from_batches(
        [pack(block, batch, "zstd") for batch in slice_batches(owners.to_batches())],
        _PAYLOAD_SCHEMA,
    )


def _pack_vectors(
    block: int, ids: np.ndarray, vectors: np.ndarray, **sorted_arrays: np.ndarray
) -> pa.RecordBatch:
    """Serialize vectors losslessly, compressing only what compresses well: id deltas and sign/exponent bytes.

    ``sorted_arrays`` are additional ascending integer arrays, delta-encoded and compressed like the ids.
    """
    split_floats, sorted_arrays = vectors.view(_byte_split_dtype(vectors.itemsize)), {
        "ids": ids,
        **sorted_arrays,
    }
    deltas = {
        name: _downcast_if_lossless(np.diff(values.astype(np.int64), prepend=0))
        for name, values in sorted_arrays.items()
    }
    compressible = {**deltas, "scales": split_floats["scale"].ravel()}
    compressed = {
        name: pack(block, pa.record_batch({name: values}), "zstd")["parcel"]
        for name, values in compressible.items()
    }
    return pack(
        block,
        pa.record_batch(
            {
                **compressed,
                "digits": [np.ascontiguousarray(split_floats["digits"]).tobytes()],
            }
        ),
    )


def _unpack_delta_ids(content: pa.RecordBatch, name: str = "ids") -> pa.Array:
    return pa.array(next(unpack(content[name]))[0].to_numpy().cumsum(dtype=np.int64))


def _unpack_vectors(content: pa.RecordBatch, rank: int) -> np.ndarray:
    low_bytes = content["digits"][0].as_buffer()
    high_bytes = next(unpack(content["scales"]))[0].to_numpy()
    split_floats = np.empty(
        len(high_bytes), _byte_split_dtype(1 + len(low_bytes) // len(high_bytes))
    )
    split_floats["digits"], split_floats["scale"] = (
        np.frombuffer(low_bytes, split_floats.dtype["digits"]),
        high_bytes,
    )
    return split_floats.view(f"f{split_floats.itemsize}").reshape(-1, rank)


def _byte_split_dtype(itemsize: int) -> np.dtype:
    return np.dtype([("digits", f"V{itemsize - 1}"), ("scale", np.uint8)])


def build_partner_requests(histories: pa.Table, num_blocks: int) -> pa.Table:
    """Build requests for each distinct ``partner`` in a block's histories, keyed by the block that stores it."""
    id_chunks = [
        pc.unique(to_ragged(content["history"])[1].field("partner"))
        for content in unpack(histories["parcel"])
    ]
    partners = np.sort(pc.unique(pa.chunked_array(id_chunks)).to_numpy())
    requesters = np.full(len(partners), histories["block"][0].as_py(), np.int32)
    requests = pa.record_batch(
        {
            "block": get_block_ids(partners, num_blocks),
            "home": requesters,
            "partner": partners,
        }
    )
    return pa.Table.from_batches(pack_by_block(requests), _PAYLOAD_SCHEMA)


def serve_requests(
    requests: pa.Table, factors: pa.Table, objective: Objective
) -> pa.Table:
    """Serve a block's incoming requests from its stored vectors.

    A request for partners returns their vectors as stored. A request holding part of a hot key's
    history returns its partial normal equations instead, which avoids shuffling those vectors.
    """
    batches = list(slice_batches(factors.to_batches()))
    is_float32 = all(
        batch["features"].type.value_type == pa.float32() for batch in batches
    )
    vectors = (to_matrix(batch["features"]) for batch in batches)
    side = _BlockSide(
        [batch["id"] for batch in batches],
        vectors,
        objective,
        np.float32 if is_float32 else np.float64,
    )
    return pa.Table.from_batches(
        _build_responses(unpack(requests["parcel"]), side), _PAYLOAD_SCHEMA
    )


def solve_block(
    block: int,
    histories: pa.Table,
    responses: pa.Table,
    objective: Objective,
    dtype: type,
) -> pa.Table:
    """Solve for a block's owners and return payloads of ``(id, positive_rows, features)``."""
    payloads = []
    for ids, positive_rows, vectors in _solve_histories(
        histories, responses, objective, dtype
    ):
        batch = pa.record_batch(
            {
                "id": ids,
                "positive_rows": _downcast_if_lossless(positive_rows),
                "features": _matrix_to_column(vectors),
            }
        )
        payloads += (
            pack(block, chunk)
            for chunk in slice_batches(
                [batch], _rows_per_payload(objective.rank, dtype)
            )
        )
    return pa.Table.from_batches(payloads, _PAYLOAD_SCHEMA)


def solve_and_serve(
    inputs: pa.Table,
    responses: pa.Table,
    objective: Objective,
    dtype: type,
    num_blocks: int,
) -> pa.Table:
    """Solve the histories in a block's ``inputs`` and serve its requests from the new vectors.

    The Gramian of those vectors is also sent to every block, as a partial Gramian for the next objective.
    """
    side, gramian, requests = _solve_block_side(inputs, responses, objective, dtype)
    if not len(side.vectors):
        return _PAYLOAD_SCHEMA.empty_table()
    partial_gramian = pa.record_batch({"share": _matrix_to_column(gramian)})
    return pa.Table.from_batches(
        [
            *_build_responses(requests, side),
            *(pack(block, partial_gramian) for block in range(num_blocks)),
        ],
        _PAYLOAD_SCHEMA,
    )


def solve_and_route(
    block: int, inputs: pa.Table, responses: pa.Table, objective: Objective, dtype: type
) -> pa.Table:
    """Solve like ``solve_and_serve``, but emit each vector once for storage, with its destinations for ``forward``.

    The first row has a null payload and holds the ``gramian`` of the block's vectors.
    """
    side, gramian, requests = _solve_block_side(inputs, responses, objective, dtype)
    equation_requests, vector_requests = (
        [request for request in requests if name in request.column_names]
        for name in ("history", "partner")
    )
    rows = [
        pa.record_batch([[block], [None]], _PAYLOAD_SCHEMA),
        *_build_responses(equation_requests, side),
        *_pack_routed_vectors(block, vector_requests, side),
    ]
    gramians = pa.chunked_array(
        [
            gramian_row := from_matrix(gramian.reshape(1, -1)),
            pa.nulls(len(rows) - 1, gramian_row.type),
        ]
    )
    return pa.Table.from_batches(rows, _PAYLOAD_SCHEMA).append_column(
        "gramian", gramians
    )


def forward(stored: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand ``solve_and_route`` rows into responses. Each row is self-contained, so any task can process it."""
    for row in slice_batches(stored, 1):
        for content in unpack(row["parcel"]):
            if "addresses" not in content.column_names:
                yield pack(row["block"][0].as_py(), content)
                continue
            ids = _unpack_delta_ids(content).to_numpy()
            vectors = _unpack_vectors(content, 1).reshape(len(ids), -1)
            dest_blocks, indices = np.divmod(
                _unpack_delta_ids(content, "addresses").to_numpy(), len(ids)
            )
            starts = np.flatnonzero(np.diff(dest_blocks, prepend=-1))
            for dest_block, requested_indices in zip(
                dest_blocks[starts].tolist(), np.split(indices, starts[1:])
            ):
                yield _pack_vectors(
                    dest_block,
                    ids[requested_indices],
                    vectors.take(requested_indices, axis=0),
                )


def _solve_block_side(
    inputs: pa.Table, responses: pa.Table, objective: Objective, dtype: type
) -> tuple["_BlockSide", np.ndarray, list[pa.RecordBatch]]:
    """Solve a block and return its new vectors, their Gramian, and the requests for them."""
    solved = list(
        _solve_histories(
            inputs.filter(pc.invert(inputs["is_order"])), responses, objective, dtype
        )
    )
    ids, _, vectors = zip(*solved) if solved else ((), (), ())
    gramian = sum(map(_gramian, vectors), np.zeros((objective.rank, objective.rank)))
    return (
        _BlockSide(ids, vectors, objective, dtype),
        gramian,
        list(unpack(inputs.filter(inputs["is_order"])["parcel"])),
    )


def _pack_routed_vectors(
    block: int, requests: Sequence[pa.RecordBatch], side: "_BlockSide"
) -> Iterator[pa.RecordBatch]:
    """Serialize requested vectors with addresses encoded as ``dest_block * vectors_in_payload + vector_index``."""
    if not requests:
        return
    sorted_requests = pa.concat_batches(requests).sort_by("partner")
    ids, counts = np.unique(sorted_requests["partner"].to_numpy(), return_counts=True)
    routes = pa.record_batch(
        {
            "id": ids,
            "homes": from_ragged(counts, sorted_requests["home"].cast(pa.int64())),
        }
    )
    for chunk in slice_batches(
        [routes], _rows_per_payload(side.objective.rank, side.vectors.dtype)
    ):
        ids, (indices, dest_blocks) = chunk["id"].to_numpy(), to_pairs(chunk["homes"])
        vectors = side.vectors.take(side.rows_of(ids), axis=0)
        yield _pack_vectors(
            block, ids, vectors, addresses=np.sort(dest_blocks * len(ids) + indices)
        )


def _build_responses(
    requests: Iterable[pa.RecordBatch], side: "_BlockSide"
) -> Iterator[pa.RecordBatch]:
    rank = side.objective.rank
    for request in requests:
        if "history" in request.column_names:
            for partial_histories in slice_batches(
                [request], _rows_per_payload(rank**2, np.float64)
            ):
                equations = _matrix_to_column(
                    Histories(partial_histories["history"], side).equations()
                )
                responses = pa.record_batch(
                    {
                        "block": partial_histories["home"],
                        "id": partial_histories["id"],
                        "equations": equations,
                    }
                )
                yield from pack_by_block(responses, None)
        else:
            for chunk in slice_batches(
                [request], _rows_per_payload(rank, side.vectors.dtype)
            ):
                ids = chunk["partner"].to_numpy()
                yield _pack_vectors(
                    chunk["home"][0].as_py(),
                    ids,
                    side.vectors.take(side.rows_of(ids), axis=0),
                )


def _solve_histories(
    histories: pa.Table, responses: pa.Table, objective: Objective, dtype: type
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Solve a block's histories, yielding ``(ids, positive_rows, vectors)``.

    Partial Gramians in ``responses`` are added to ``objective`` in sorted order, so arrival order has no effect.
    """
    contents = list(unpack(responses["parcel"]))
    partners, partial_equations, partial_gramians = (
        [content for content in contents if name in content.column_names]
        for name in ("digits", "equations", "share")
    )
    if partial_gramians:
        objective = objective.plus(
            np.sort(
                [_column_to_matrix(content["share"]) for content in partial_gramians],
                axis=0,
            ).sum(axis=0)
        )
    rotated = (
        _unpack_vectors(content, objective.rank) @ objective.axes
        for content in partners
    )
    side = _BlockSide(
        [_unpack_delta_ids(content) for content in partners], rotated, objective, dtype
    )
    for owners in unpack(histories["parcel"]):
        full_histories = Histories(owners["history"], side)
        yield owners["id"], full_histories.positive_rows, full_histories.solve().astype(
            dtype
        )

    if partial_equations:
        ids = pc.unique(
            pa.chunked_array([content["id"] for content in partial_equations])
        )
        sums = np.zeros((len(ids), partial_equations[0]["equations"].type.list_size))
        for content in partial_equations:
            sums[pc.index_in(content["id"], ids).to_numpy()] += _column_to_matrix(
                content["equations"]
            )
        yield ids, sums[:, -1].astype(np.int64), objective.solve_summed(
            objective.rotated(sums)
        ).astype(dtype)


def _gramian(vectors: np.ndarray) -> np.ndarray:
    vectors_f64 = vectors.astype(np.float64, copy=False)
    return vectors_f64.T @ vectors_f64


class _BlockSide:
    """A ``FixedSide`` equivalent built from chunks in any order. It does not rotate the vectors."""

    def __init__(
        self,
        ids: Sequence[pa.Array],
        parts: Iterable[np.ndarray],
        objective: Objective,
        dtype: type,
    ):
        all_ids = np.concatenate(
            [np.empty(0, np.int64), *(part.to_numpy() for part in ids)]
        )
        self.objective = objective
        self.vectors = np.empty((len(all_ids), objective.rank), dtype)
        offset = 0
        for part in parts:
            self.vectors[offset : offset + len(part)] = part
            offset += len(part)

        if (
            len(all_ids)
            and all_ids.min() >= 0
            and all_ids.max() < _MAX_SLOTS_PER_ID * len(all_ids)
        ):
            self._sorted = None
            self._rows = np.zeros(all_ids.max() + 1, np.int32)
            self._rows[all_ids] = np.arange(len(all_ids))
        else:
            self._rows = np.argsort(all_ids)
            self._sorted = all_ids[self._rows]

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        return self._rows.take(
            ids if self._sorted is None else np.searchsorted(self._sorted, ids)
        )


def _rows_per_payload(width: int, dtype: type) -> int:
    return max(1, _PAYLOAD_BYTES // (width * np.dtype(dtype).itemsize))


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    downcast = values.astype(np.int32)
    return downcast if (downcast == values).all() else values


def _matrix_to_column(matrix: np.ndarray) -> pa.FixedSizeListArray:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def _column_to_matrix(column: pa.FixedSizeListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)
