"""A k-nearest-neighbours quality classifier over latent semantic analysis (LSA) embeddings.

Each text is represented as a bag of hashed terms: words, word shapes (case, digits, punctuation), word lengths, and
features for repetition and text length. TF-IDF weights are reduced by a truncated singular value decomposition.
The labelled embeddings are broadcast, every document is compared with all of them, and the labels of its nearest
neighbours are averaged, weighted by cosine similarity. A document's score depends only on its text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, lit, xxhash64

from footfall.functions.columns import DEFAULT_SEED
from footfall.llm.batches import (
    iter_bounded_batches,
    iter_bounded_slices,
    to_binary_array,
    hash_strings,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_start_mask,
    split_words,
)
from footfall.llm.shingles import hash_ngrams
from footfall.llm.text import select_id_and_text, text_or_empty
from footfall.tasks import broadcast_by_value, register_pickle_by_value

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 15
MIN_QUALITY_SCORE = 0.7

TERM_FEATURE_SIZES = {
    "word": 512,
    "shape": 256,
    "word_length": 24,
    "repetition": 6,
    "text_length": 20,
}
SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode()
    + string.digits.encode()
    + string.ascii_lowercase.encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

# Embeddings are integer vectors of about this norm, so their dot products are exact in float32 in any summation order.
EMBEDDING_NORM = 4000
DOCS_PER_BLOCK = 128


@dataclass(frozen=True)
class QualityModel:
    projection: (
        np.ndarray
    )  # Maps term weights to latent dimensions, including IDF weighting
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted mean label of each text's k nearest examples, including ties with the k-th.

        A text with no similar example gets the mean of all labels. If the model has no examples, every text scores 1.
        """
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 1.0)
        if len(self.labels):
            for start, stop in iter_bounded_slices(texts):
                vectors = _embed(
                    compute_term_weights(texts[start:stop]), self.projection
                )
                for block_start in range(0, len(vectors), DOCS_PER_BLOCK):
                    block = slice(block_start, block_start + DOCS_PER_BLOCK)
                    self._vote(vectors[block], scores[start:stop][block])
        return scores.clip(0, 1)

    def _vote(self, vectors: np.ndarray, scores: np.ndarray) -> None:
        # A document's norm scales all its similarities equally, so it affects neither the neighbours nor the score.
        similarity = vectors @ self.examples.T
        similarity /= np.maximum(np.linalg.norm(self.examples, axis=1), 1)
        kth = max(len(self.labels) - self.neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarity, kth, axis=1)[:, kth], np.finfo(np.float32).tiny
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(similarity >= thresholds[:, None]), len(self.labels)
        )
        weights = similarity[rows, neighbours].astype(np.float64)
        total = np.bincount(rows, weights, len(vectors))
        np.divide(
            np.bincount(rows, weights * self.labels[neighbours], len(vectors)),
            total,
            out=scores,
            where=total > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    n_neighbours: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents, given ``labels`` (``doc_id`` and a ``label`` from 0 to 1).

    Examples are sampled by a seeded hash. Null labels, null ids and labels with no matching document are ignored, and
    multiple labels for the same id are averaged.
    """
    docs = select_id_and_text(docs)
    mean_labels = (
        labels.filter("label BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(avg("label").cast("double").alias("label"))
    )
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled = (
        mean_labels.join(docs, "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            weights = compute_term_weights(batch["text"])
            packed = to_binary_array(
                weights.ravel(), np.arange(len(batch) + 1) * weights.shape[1]
            ).cast(pa.binary())
            yield batch.drop_columns("text").append_column("weights", packed)

    table = (
        examples.mapInArrow(featurize, "doc_id bigint, label double, weights binary")
        .toArrow()
        .sort_by("doc_id")
    )
    weights = (
        get_bytes_and_offsets(table["weights"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, sum(TERM_FEATURE_SIZES.values()))
    )
    projection = _fit_lsa_projection(weights, dimensions)
    return QualityModel(
        projection, _embed(weights, projection), table["label"].to_numpy(), n_neighbours
    )


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Score the ``text`` column from 0 to 1. Null is scored as empty, and identical texts get identical scores."""
    broadcast_model = broadcast_by_value(spark, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    # Mark the UDF nondeterministic so the optimizer won't copy the call into a filter and score every text twice.
    return score.asNondeterministic()(text_or_empty())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, without a shuffle."""
    return docs.filter(quality_score(docs.sparkSession, model) >= min_score)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies, for every feature in ``TERM_FEATURE_SIZES``."""
    words, n_texts = split_words(texts), len(texts)
    n_words = np.bincount(words.rows, minlength=n_texts)

    def compute_frequencies(
        feature: str, rows: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        width = TERM_FEATURE_SIZES[feature]
        counts = np.bincount(rows * width + terms, minlength=n_texts * width).reshape(
            n_texts, width
        )
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_word_feature(feature: str, values: np.ndarray) -> np.ndarray:
        return compute_frequencies(
            feature,
            words.rows,
            (values % TERM_FEATURE_SIZES[feature]).astype(np.int32)[words.codes],
        )

    vocab_hashes = hash_strings(pc.ascii_lower(words.vocabulary))
    lengths = np.minimum(
        pc.utf8_length(words.vocabulary).to_numpy(),
        TERM_FEATURE_SIZES["word_length"] - 1,
    )
    text_length_bucket = np.minimum(
        np.log2(n_words + 0.5) + 1, TERM_FEATURE_SIZES["text_length"] - 1
    ).astype(np.int32)
    word_hashes = vocab_hashes[words.codes]
    repetition_ratios = [
        np.bincount(
            words.rows[~run_start_mask(words.rows, word_hashes)], minlength=n_texts
        )
        / np.maximum(n_words, 1),
        _repetition_ratio(words.rows, word_hashes, n_texts),
        _repetition_ratio(*hash_ngrams(words.rows, word_hashes, n_texts, 3), n_texts),
    ]
    features = [
        compute_word_feature("word", vocab_hashes),
        compute_word_feature("shape", _hash_word_shapes(words.vocabulary)),
        compute_word_feature("word_length", lengths),
        np.column_stack(
            [*repetition_ratios, *[1 - ratio for ratio in repetition_ratios]]
        ),
        compute_frequencies("text_length", np.arange(n_texts), text_length_bucket) / 4,
    ]
    return np.sqrt(np.hstack(features)).astype(np.float16)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's runs of capitals, digits, other letters and symbols: "Hello!!" and "Go!" have the same shape."""
    data, offsets = get_bytes_and_offsets(words)
    char_classes = np.frombuffer(
        data.tobytes().translate(SHAPE_TRANSLATION_TABLE), np.uint8
    )
    is_run_start = run_start_mask(
        char_classes, np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
    )
    shapes = to_binary_array(
        char_classes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _repetition_ratio(rows: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    keys = np.sort(rows.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    return np.bincount(rows[~run_start_mask(keys)], minlength=n_texts) / np.maximum(
        np.bincount(rows, minlength=n_texts), 1
    )


def _fit_lsa_projection(weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of the examples' TF-IDF matrix, scaled by each term's IDF."""
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    gram = np.zeros((len(idf), len(idf)))
    for block in np.array_split(weights, len(weights) // 1024 + 1):
        gram += (block * idf).T @ (block * idf)
    return (
        idf[:, None]
        * np.linalg.eigh(gram)[1][:, ::-1][:, : min(dimensions, len(weights))]
    )


def _embed(weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    latent = np.vstack(
        [
            block @ projection
            for block in np.array_split(weights, len(weights) // 1024 + 1)
        ]
    )
    norms = np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    return np.rint(latent * (EMBEDDING_NORM / norms)).astype(np.float32)


register_pickle_by_value(__name__)
