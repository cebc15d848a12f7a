"""Binary storage for a tokenized corpus: concatenated token ids with Elias-Fano encoded document boundaries.

A store is a folder of shards in ascending ``doc_id`` order and a Parquet ``manifest`` with one row per shard. The
manifest is written last, so its presence marks the store as complete. Each shard has this little-endian layout:

1. token ids, as uint16 if the vocabulary fits and uint32 otherwise, readable with ``numpy.memmap``;
2. document boundary offsets, Elias-Fano encoded;
3. document ids as deltas from the first id, Elias-Fano encoded;
4. a trailer (``TRAILER_FORMAT``).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from footfall.llm.batches import (
    MAX_BATCH_ROWS,
    iter_bounded_batches,
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
)
from footfall.llm.copies import split_heavy_duplicates
from footfall.llm.elias_fano import EliasFano
from footfall.llm.shared_files import atomic_output, require_empty_folder
from footfall.llm.text import select_id_and_text, row_bytes
from footfall.llm.tokenizer import Encoder
from footfall.sources.arrow_files import open_input
from footfall.sources.files import Store, escape_glob
from footfall.tasks import broadcast_by_value, register_pickle_by_value

MAGIC = b"FFTOKEN1"
TRAILER_FORMAT = "<QQQqB8s"  # Byte lengths of sections 1, 2 and 3, first doc_id, bytes per token id, MAGIC
TOKENS_PER_READ = 1 << 20

MANIFEST_SCHEMA = "shard int, file string, n_docs bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame, folder: str, vocabulary_path: str, end_id: int
) -> None:
    """Tokenize each text with the given vocabulary, append ``end_id``, and write a store to a new or empty folder.

    Every row is a document; a null or empty text encodes to just ``end_id``. Null ids sort first, and rows with the
    same id are ordered by the CRC-32 of their text. One shard is written per shuffle partition, and heavily
    duplicated rows are spread across several shards.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    encoder = broadcast_by_value(spark, Encoder(vocabulary_path, end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter_bounded_batches(batches)
        if (first_batch := next(batches, None)) is not None:
            yield _write_shard(
                chain([first_batch], batches),
                folder,
                TaskContext.get().partitionId(),
                encoder.value,
            )

    sort_keys = "doc_id", crc32("text")
    numbered_docs = split_heavy_duplicates(
        select_id_and_text(docs), row_bytes()
    ).numbered()
    sorted_docs = numbered_docs.repartitionByRange(
        *sort_keys, "copy"
    ).sortWithinPartitions(*sort_keys, "text")
    # The unpartitioned window is safe because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA).withColumn(
        "start", start
    ).write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values. If ``between`` is given, only documents with an id in that inclusive
    range are returned, and only their bytes are read.
    """
    folder = Store(spark, folder).qualified(folder)
    shards = spark.read.schema(f"{MANIFEST_SCHEMA}, start bigint").parquet(
        escape_glob(f"{folder}/manifest")
    )
    if between:
        shards = shards.filter(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input(f"{folder}/{entry['file']}") as file:
                reader = ShardReader(file)
                yield from reader.documents(reader.places(between), entry["start"])

    return shards.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read_shards, DOCUMENT_SCHEMA
    )


class ShardReader:
    """Random-access reader for the documents in an open shard file."""

    def __init__(self, file: pa.NativeFile):
        trailer_size = struct.calcsize(TRAILER_FORMAT)
        trailer = file.read_at(trailer_size, max(file.size() - trailer_size, 0))
        if not trailer.endswith(MAGIC):
            raise ValueError("Not a complete token shard")
        token_bytes, boundary_bytes, doc_id_bytes, self._first_id, self._width, _ = (
            struct.unpack(TRAILER_FORMAT, trailer)
        )
        self._file = file
        self._boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, token_bytes)
        )
        self._names = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )
        self._unnamed = self._boundaries.count - 1 - self._names.count

    def places(self, between: tuple[int, int] | None = None) -> range:
        """Return the indices of all documents, or of those with an id in the inclusive range ``between``."""
        if between is None:
            return range(self._boundaries.count - 1)
        bounds = between[0] - self._first_id, between[1] + 1 - self._first_id
        return range(
            *(self._unnamed + self._names.count_below(bound) for bound in bounds)
        )

    def documents(
        self, indices: range, shard_offset: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield the documents at ``indices`` in bounded batches. ``shard_offset`` is the token count of earlier shards."""
        for batch_start in indices[::MAX_BATCH_ROWS]:
            boundary_indices = np.arange(
                batch_start, min(batch_start + MAX_BATCH_ROWS, indices.stop) + 1
            )
            offsets = self._boundaries.select(boundary_indices).astype(np.int64)
            splits = [
                *np.flatnonzero(run_start_mask(offsets[:-1] // TOKENS_PER_READ)),
                len(boundary_indices) - 1,
            ]
            for low, high in zip(splits, splits[1:]):
                yield self._batch(
                    boundary_indices[low:high], offsets[low : high + 1], shard_offset
                )

    def _batch(
        self, indices: np.ndarray, offsets: np.ndarray, shard_offset: int
    ) -> pa.RecordBatch:
        data = self._file.read_at(
            int(offsets[-1] - offsets[0]) * self._width, int(offsets[0]) * self._width
        )
        ids = np.frombuffer(data, f"<u{self._width}").astype("<u4")
        has_doc_id = indices >= self._unnamed
        doc_ids = np.zeros(len(indices), np.int64)
        doc_ids[has_doc_id] = (
            self._names.select(indices[has_doc_id] - self._unnamed).view(np.int64)
            + self._first_id
        )
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=~has_doc_id),
                "start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets - offsets[0]).cast(pa.binary()),
            }
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, shard_id: int, encoder: Encoder
) -> pa.RecordBatch:
    """Stream sorted documents to a shard file and return its manifest row."""
    file_name = f"shard-{shard_id:06d}.tokens"
    width = 2 if encoder.largest_id < 1 << 16 else 4
    lengths, doc_ids = [], []
    with atomic_output(f"{folder}/{file_name}") as file:
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            file.write(ids.astype(f"<u{width}").tobytes())
            lengths.append(np.diff(offsets))
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        offsets, doc_ids = lengths_to_offsets(np.concatenate(lengths)), np.concatenate(
            doc_ids
        )
        first_id, last_id = (
            (int(doc_ids[0]), int(doc_ids[-1])) if len(doc_ids) else (None, None)
        )
        encoded_offsets = EliasFano.encode(offsets).to_bytes()
        encoded_doc_ids = EliasFano.encode(
            (doc_ids - (first_id or 0)).view(np.uint64)
        ).to_bytes()
        sizes = int(offsets[-1]) * width, len(encoded_offsets), len(encoded_doc_ids)
        file.write(
            encoded_offsets
            + encoded_doc_ids
            + struct.pack(TRAILER_FORMAT, *sizes, first_id or 0, width, MAGIC)
        )
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [file_name],
            "n_docs": [len(offsets) - 1],
            "n_tokens": offsets[-1:],
            "first_doc_id": pa.array([first_id], pa.int64()),
            "last_doc_id": pa.array([last_id], pa.int64()),
        }
    )


register_pickle_by_value(__name__)
