"""Array helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.tasks import register_pickle_by_value

MAX_BATCH_BYTES = 4 << 20
MAX_BATCH_ROWS = 4096


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    rows: np.ndarray  # source row index of each word
    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array


def iter_bounded_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``MAX_BATCH_ROWS`` rows and ``MAX_BATCH_BYTES`` of ``text``.

    A text that exceeds the byte limit gets its own batch.
    """
    for batch in batches:
        for start, stop in iter_bounded_slices(batch["text"]):
            yield batch.slice(start, stop - start)


def iter_bounded_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` slice bounds of ``texts`` for ``iter_bounded_batches``."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + MAX_BATCH_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + MAX_BATCH_ROWS)
        yield start, stop
        start = stop
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``data``, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap ``values`` in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply ``bytes.translate`` to every text using the given translation table."""
    data, offsets = get_bytes_and_offsets(texts)
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
    ).view(pa.large_string())


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        pc.list_value_length(word_lists).to_numpy(),
    )
    is_non_empty = codes != encoded.dictionary.index("").as_py()
    return WordBatch(row_indices[is_non_empty], codes[is_non_empty], encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


register_pickle_by_value(__name__)
