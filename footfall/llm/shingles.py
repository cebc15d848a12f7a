"""Word shingles as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.batches import (
    iter_bounded_batches,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)
from footfall.tasks import register_pickle_by_value

HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_ngrams(
    rows: np.ndarray, hashes: np.ndarray, n_texts: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram of ``size`` hashed words.

    A text with at least one word but fewer than ``size`` produces a single n-gram.
    """
    word_counts = np.bincount(rows, minlength=n_texts)
    padded = np.zeros(len(hashes) + (size - 1) * n_texts, np.uint64)
    padded[np.arange(len(hashes)) + (size - 1) * rows] = hashes
    ngram_hashes = padded[: len(padded) - size + 1].copy()
    for offset in range(1, size):
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
        ngram_hashes *= np.uint64(HASH_MULTIPLIER)
        ngram_hashes += padded[offset : offset + len(ngram_hashes)]
    ngram_counts = np.minimum(word_counts, np.maximum(word_counts - size + 1, 1))
    return (
        np.repeat(np.arange(n_texts, dtype=np.int32), ngram_counts),
        ngram_hashes[
            concat_ranges(lengths_to_offsets(word_counts + size - 1)[:-1], ngram_counts)
        ],
    )


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each text's distinct shingles, sorted by both. Ignores ASCII case."""
    words = split_words(pc.ascii_lower(texts))
    rows, hashes = hash_ngrams(
        words.rows, hash_strings(words.vocabulary)[words.codes], len(texts), size
    )
    for row_hashes in np.split(hashes, np.searchsorted(rows, np.arange(1, len(texts)))):
        row_hashes.sort()
    distinct_mask = run_start_mask(rows, hashes)
    return rows[distinct_mask], hashes[distinct_mask]


def compute_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Return ``set_id`` and the hashed ``shingles`` for each (``set_id``, ``text``) row."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            rows, hashes = compute_shingle_sets(batch["text"], size)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            shingles = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield pa.record_batch({"set_id": batch["set_id"], "shingles": shingles})

    return texts.mapInArrow(shingle_partition, "set_id bigint, shingles array<bigint>")


register_pickle_by_value(__name__)
