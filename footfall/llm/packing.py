"""Packing of documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity, into full sequences and one remainder. The remainders are
packed longest first, each into the first sequence with enough space. Documents are hashed into random groups of a few
thousand that are packed independently, which wastes only slightly more space than packing globally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, substring, xxhash64

from footfall.functions.columns import DEFAULT_SEED
from footfall.llm.batches import (
    iter_bounded_batches,
    to_binary_array,
    lengths_to_offsets,
)
from footfall.llm.copies import split_heavy_duplicates
from footfall.llm.text import select_id_and_text, row_bytes
from footfall.llm.tokenizer import Encoder
from footfall.tasks import broadcast_by_value, register_pickle_by_value

GROUP_BYTES = 8 << 20

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in PIECE_FIELDS)}>>"
)


class Document(NamedTuple):
    doc_id: int | None
    ids: np.ndarray


class Piece(NamedTuple):
    document: Document
    start: int
    length: int


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node holds the maximum of its two children."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def take(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough capacity, in logarithmic time, and return the bin's index."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        bin_index = node - self._leaves
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each bin's items as indices into ``sizes``. Items of equal size are packed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    bins = {}
    for item in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        bins.setdefault(tree.take(sizes[item]), []).append(item)
    return list(bins.values())


def pack_sequences(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int = 1024,
    pad_id: int = 0,
    group_bytes: int = GROUP_BYTES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenize each text using the file at ``vocabulary_path``, append ``end_id``, and pack the ids into sequences.

    Each output row has a unique ``sequence_id``, ``n_tokens`` excluding padding, ``ids`` as little-endian unsigned
    32-bit integers, and ``pieces``. Each piece begins at ``offset`` in the sequence and holds ``length`` of a
    document's ``doc_tokens`` tokens, beginning at ``start`` in the document. Sequences are padded to ``capacity``
    unless their length is a power of two.

    Every input row is a document, including duplicates and rows with a null id; a null or empty text encodes to just
    the end id. The result depends on the rows and the ``seed``, not on row order or partitioning.
    """
    if capacity < 1:
        raise ValueError(f"A sequence holds at least one token, not {capacity}")
    duplicate_split = split_heavy_duplicates(
        select_id_and_text(docs), row_bytes(), group_bytes
    )
    n_groups = duplicate_split.n_bytes // group_bytes + 1
    encoder = broadcast_by_value(docs.sparkSession, Encoder(vocabulary_path, end_id))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, group_docs in groupby(
            _encode_documents(batches, encoder.value), itemgetter(0)
        ):
            sequence_ids = count(group_id << 32)
            for documents in _chunk_documents(
                map(itemgetter(1), group_docs), group_bytes
            ):
                yield _build_sequence_batch(
                    _pack_documents(documents, capacity), sequence_ids, capacity, pad_id
                )

    group_id = pmod(xxhash64(lit(seed), "doc_id", "text", "copy"), lit(n_groups))
    grouped = duplicate_split.numbered().select(
        "doc_id", "text", group_id.alias("group")
    )
    n_partitions = min(
        n_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    grouped = grouped.repartitionById(
        n_partitions, (col("group") % n_partitions).cast("int")
    )
    return grouped.sortWithinPartitions("group", "doc_id", "text").mapInArrow(
        pack, SEQUENCE_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_sequences`` into one row per piece, with its ``sequence_id`` and token ``ids``."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    ids = substring(
        "ids", (col("offset") * 4 + 1).cast("int"), (col("length") * 4).cast("int")
    )
    return pieces.withColumn("ids", ids)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int, Document]]:
    for batch in iter_bounded_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        documents = map(
            Document, batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        )
        yield from zip(batch["group"].to_pylist(), documents)


def _chunk_documents(
    documents: Iterator[Document], max_tokens: int
) -> Iterator[list[Document]]:
    """Split a group into chunks of bounded size. Only very long texts or duplicate rows cause multiple chunks."""
    chunk, n_tokens = [], 0
    for document in documents:
        if n_tokens > max_tokens:
            yield chunk
            chunk, n_tokens = [], 0
        chunk.append(document)
        n_tokens += len(document.ids)
    yield chunk


def _pack_documents(documents: list[Document], capacity: int) -> list[list[Piece]]:
    full_pieces, remainders = [], []
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            piece = Piece(document, start, min(capacity, len(document.ids) - start))
            (full_pieces if piece.length == capacity else remainders).append(piece)
    bins = first_fit_decreasing([piece.length for piece in remainders], capacity)
    return [[piece] for piece in full_pieces] + [
        [remainders[item] for item in items] for items in bins
    ]


def _build_sequence_batch(
    sequences: list[list[Piece]],
    sequence_ids: Iterator[int],
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    token_counts = np.array(
        [sum(piece.length for piece in pieces) for pieces in sequences]
    )
    sequence_offsets = lengths_to_offsets(
        np.where(token_counts & (token_counts - 1), capacity, token_counts)
    )
    ids = np.full(sequence_offsets[-1], pad_id, "<u4")
    piece_metadata = []
    for sequence_start, pieces in zip(sequence_offsets.tolist(), sequences):
        offset, rows = 0, []
        for document, start, length in pieces:
            ids[sequence_start + offset : sequence_start + offset + length] = (
                document.ids[start : start + length]
            )
            rows.append((document.doc_id, start, length, len(document.ids), offset))
            offset += length
        piece_metadata.append(rows)
    return pa.record_batch(
        {
            "sequence_id": np.fromiter(sequence_ids, np.int64, len(sequences)),
            "n_tokens": token_counts,
            "ids": to_binary_array(ids, sequence_offsets).cast(pa.binary()),
            "pieces": pa.array(
                piece_metadata,
                pa.list_(pa.struct([(name, pa.int64()) for name in PIECE_FIELDS])),
            ),
        }
    )


register_pickle_by_value(__name__)
