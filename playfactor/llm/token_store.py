"""Token id storage, compressed per document with a shared Zstandard dictionary.

Directory layout::

    dictionary              trained on the token ids of short documents, which compress poorly on their own
    data/part-000000.zst    one frame per document, in ascending doc_id order across the files
    index/                  Parquet: doc_id, file, byte_offset, byte_length, tokens_before, n_tokens
    manifest.json           id dtype, end token id, dictionary SHA-256 and per-file token counts; written last

Reading a document takes one range read and one frame decompression. Executors access the store via ``pyarrow.fs``.
"""

import hashlib
import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length

from playfactor.kernels.arrow import from_ragged
from playfactor.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    from_bytes,
    iter_row_slices,
    slice_by_size,
)
from playfactor.llm.frames import bounded_sample, select_texts_with_id
from playfactor.llm.tokens import Vocabulary, cache_per_worker
from playfactor.runtime.files import HadoopFileSystem, join
from playfactor.runtime.parallel import task_count
from playfactor.runtime.session import create_local_dataframe

_INDEX_SCHEMA = "doc_id bigint, file int, byte_offset bigint, byte_length bigint, tokens_before bigint, n_tokens bigint"

# Maximum text size for dictionary training. Only short texts benefit from a dictionary.
_SHORT_TEXT_BYTES = 8_192


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    path: str,
    num_files: int | None = None,
    dictionary_bytes: int = 64 << 10,
    sample_size: int = 2_000,
    level: int = 3,
) -> "TokenStore":
    """Tokenize each text, append ``end_id``, and write a new store of up to ``num_files`` data files (one per task).

    The dictionary is trained on the short texts among ``sample_size`` documents, sampled by a hash of their ids.
    Token ids use two bytes if the vocabulary allows, and four otherwise. A null or empty text is stored as
    just ``end_id``. Rows with duplicate ids are all stored, ordered by text; rows with a null id are dropped.
    """
    spark = docs.sparkSession
    HadoopFileSystem(spark).require_absent(path)
    store_uri = HadoopFileSystem(spark).uri(path)
    id_type = "<u2" if max(vocabulary.largest_id(), end_id) < 1 << 16 else "<u4"
    texts = select_texts_with_id(docs)

    sample = (
        bounded_sample(texts, sample_size)
        .filter(octet_length("text") <= _SHORT_TEXT_BYTES)
        .toArrow()
    )
    examples = _serialize(
        vocabulary.encoder(end_id)(sample["text"].combine_chunks()), id_type
    )
    dictionary = _train_dictionary(examples, dictionary_bytes)
    fs, root = FileSystem.from_uri(store_uri)
    fs.create_dir(join(root, "data"))
    with fs.open_output_stream(join(root, "dictionary")) as stream:
        stream.write(dictionary)
    get_encoder = cache_per_worker(spark, lambda: vocabulary.encoder(end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, dict_data=zstd_dict, write_checksum=True, write_dict_id=False
        )
        with _DataFile(store_uri, TaskContext.get().partitionId()) as data_file:
            for batch in iter_row_slices(batches):
                token_ids = get_encoder()(batch["text"])
                frames = [
                    compressor.compress(payload)
                    for payload in _serialize(token_ids, id_type)
                ]
                yield data_file.append(
                    batch["doc_id"], frames, token_ids.value_lengths().to_numpy()
                )

    sorted_df = texts.repartitionByRange(
        num_files or task_count(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        join(path, "index")
    )

    token_counts = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(join(path, "index"))
        .groupBy("file")
        .sum("n_tokens")
    )
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "files": [
            {"file": file_id, "tokens": count}
            for file_id, count in sorted(token_counts.collect())
        ],
    }
    HadoopFileSystem(spark).write_json(join(path, "manifest.json"), manifest)
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a completed store. Opening it fails if the dictionary checksum does not match the manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = HadoopFileSystem(spark).uri(path)
        self.manifest = HadoopFileSystem(spark).read_json(join(path, "manifest.json"))
        fs, root = FileSystem.from_uri(self._folder)
        with fs.open_input_file(join(root, "dictionary")) as stream:
            self._dictionary = stream.read()
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary of {path} does not have the hash that its manifest records"
            )

    def index(self) -> DataFrame:
        """Return each document's file location and its global token offset, ``start``."""
        files = self.manifest["files"]
        file_starts = zip(
            (entry["file"] for entry in files),
            lengths_to_offsets([entry["tokens"] for entry in files]).tolist(),
        )
        return (
            self._spark.read.schema(_INDEX_SCHEMA)
            .parquet(join(self._path, "index"))
            .join(
                broadcast(
                    create_local_dataframe(
                        self._spark, file_starts, "file int, file_start bigint"
                    )
                ),
                "file",
            )
            .withColumn("start", col("file_start") + col("tokens_before"))
            .select("doc_id", "file", "byte_offset", "byte_length", "start", "n_tokens")
        )

    def read(
        self, condition: Column | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Return ``(doc_id, start, ids)`` for the ``index`` rows matching ``condition``, reading only their frames.

        Token ids are returned as an array, or as packed little-endian uint32 values if ``as_bytes`` is set.
        """
        store_uri = self._folder
        dictionary = self._dictionary
        id_type = self.manifest["id_type"]

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(store_uri)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for entries in itertools.chain.from_iterable(
                map(_group_adjacent_entries, batches)
            ):
                offsets = lengths_to_offsets(entries["byte_length"].to_numpy())
                with fs.open_input_file(
                    _data_path(root, entries["file"][0].as_py())
                ) as stream:
                    frames = memoryview(
                        stream.read_at(offsets[-1], entries["byte_offset"][0].as_py())
                    )
                arrays = [
                    np.frombuffer(decompressor.decompress(frames[start:end]), id_type)
                    for start, end in itertools.pairwise(offsets)
                ]
                lengths = np.array([len(array) for array in arrays])
                values = np.concatenate(arrays).astype("<i4")
                if as_bytes:
                    token_ids = from_bytes(
                        values, 4 * lengths_to_offsets(lengths), pa.binary()
                    )
                else:
                    token_ids = from_ragged(lengths, values)
                yield entries.select(["doc_id", "start"]).append_column(
                    "ids", token_ids
                )

        index_df = self.index() if condition is None else self.index().filter(condition)
        return (
            index_df.repartitionByRange(task_count(self._spark), "file", "byte_offset")
            .sortWithinPartitions("file", "byte_offset")
            .mapInArrow(
                decompress,
                f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}",
            )
        )


class _DataFile:
    """Writes frames to a temporary file and renames it on success, so task retries are idempotent."""

    def __init__(self, store_uri: str, number: int):
        self._system, root = FileSystem.from_uri(store_uri)
        self._number = number
        self._path = _data_path(root, number)
        self._draft = join(root, "data", f"_draft-{uuid.uuid4().hex}")
        self._bytes = self._tokens = 0

    def __enter__(self) -> "_DataFile":
        self._stream = self._system.open_output_stream(self._draft)
        return self

    def append(
        self, doc_ids: pa.Array, frames: list[bytes], token_counts: np.ndarray
    ) -> pa.RecordBatch:
        """Write a batch of document frames and return their index rows."""
        self._stream.write(b"".join(frames))
        byte_offsets = self._bytes + lengths_to_offsets(
            [len(frame) for frame in frames]
        )
        token_offsets = self._tokens + lengths_to_offsets(token_counts)
        self._bytes, self._tokens = byte_offsets[-1], token_offsets[-1]
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "file": np.full(len(frames), self._number, np.int32),
                "byte_offset": byte_offsets[:-1],
                "byte_length": np.diff(byte_offsets),
                "tokens_before": token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
            }
        )

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type is None and self._bytes:
            self._system.move(self._draft, self._path)
        else:
            self._system.delete_file(self._draft)


def _data_path(root: str, number: int) -> str:
    return join(root, "data", f"part-{number:06d}.zst")


def _serialize(token_ids: pa.ListArray, id_type: str) -> list[bytes]:
    values = token_ids.flatten().to_numpy().astype(id_type)
    return from_bytes(
        values,
        values.itemsize * lengths_to_offsets(token_ids.value_lengths().to_numpy()),
        pa.binary(),
    ).to_pylist()


def _train_dictionary(examples: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to a raw-content dictionary if there are too few examples."""
    try:
        return zstandard.train_dictionary(size, examples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(examples)[: size - 8]


def _group_adjacent_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group sorted index rows into contiguous runs that each fit in one moderately sized range read."""
    file_ids, offsets, lengths = (
        entries[name].to_numpy() for name in ("file", "byte_offset", "byte_length")
    )
    gaps = (
        np.flatnonzero(
            (file_ids[1:] != file_ids[:-1])
            | (offsets[1:] != offsets[:-1] + lengths[:-1])
        )
        + 1
    )
    for start, end in itertools.pairwise([0, *gaps, len(entries)]):
        for row_slice in slice_by_size(
            lengths_to_offsets(lengths[start:end]), SLICE_BYTES
        ):
            yield entries[start:end][row_slice]
