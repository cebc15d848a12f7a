"""Top-k search over one shard of an inverted index using block-max WAND (Ding and Suel, 2011).

Rare terms are *leading*: they are scored up front. Frequent terms are *lagging*: their scoring is deferred while the
sum of their maximum scores stays below the *threshold*, the current k-th best score. A document is a *pivot* if its
leading-term score plus the block maxima of the lagging terms could reach the threshold. Lagging cursors advance only
to pivots. This implementation processes documents in batches, scoring the pivots with the highest upper bounds first
so that the threshold rises early.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from footfall.llm.batches import lengths_to_offsets, concat_ranges
from footfall.tasks import register_pickle_by_value

DOCS_PER_BLOCK = 32
MAX_LAGGING_CELLS = 6_000_000

# A term may lag if it occurs in at least FREQUENT_TERM_RATIO of the documents, and only while the maximum scores of
# all lagging terms sum to less than LAGGING_RATIO of the threshold.
FREQUENT_TERM_RATIO = 1 / 16
LAGGING_RATIO = 1 / 2

# Shards sum term scores in different orders. Rounding makes identical documents tie regardless of their shard.
SCORE_DECIMALS = 6
SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


@dataclass(frozen=True)
class Postings:
    """Concatenated posting lists for sorted ``terms``.

    ``sizes`` holds the length of each list, ``docs`` the document indices, and ``counts`` the term frequencies.
    """

    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray


class Searcher:
    """Runs queries on one shard. ``norms`` is the BM25 length normalization per document, and ``ranks`` breaks ties."""

    def __init__(
        self, postings: Postings, norms: np.ndarray, ranks: np.ndarray, k1: float
    ):
        self._terms = postings.terms
        self._sizes = postings.sizes
        self._docs = postings.docs
        self._ranks = ranks
        self._starts = lengths_to_offsets(postings.sizes)[:-1]
        self._impacts = norms[postings.docs]
        self._impacts += postings.counts
        np.divide(postings.counts, self._impacts, out=self._impacts)
        self._impacts *= k1 + 1
        self._list_maxima = np.maximum.reduceat(self._impacts, self._starts)
        self.fully_scored = 0

        # Store the longest posting lists as dense arrays indexed by document, for constant-time access to any pivot.
        n_blocks = -(-len(norms) // DOCS_PER_BLOCK)
        dense_lists = np.flatnonzero(self._sizes >= FREQUENT_TERM_RATIO * len(norms))
        dense_lists = dense_lists[np.argsort(-self._sizes[dense_lists])][
            : MAX_LAGGING_CELLS // (n_blocks * DOCS_PER_BLOCK)
        ]
        self._lagging_row = np.full(len(self._terms), -1)
        self._lagging_row[dense_lists] = np.arange(len(dense_lists))
        self._by_document = np.zeros((len(dense_lists), n_blocks * DOCS_PER_BLOCK))
        for row, start, size in zip(
            self._by_document, self._starts[dense_lists], self._sizes[dense_lists]
        ):
            row[self._docs[start : start + size]] = self._impacts[start : start + size]
        self._block_maxima = self._by_document.reshape(
            len(dense_lists), n_blocks, DOCS_PER_BLOCK
        ).max(axis=2)

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list id of each term, or -1 if the term is not in this shard."""
        list_ids = np.minimum(np.searchsorted(self._terms, terms), len(self._terms) - 1)
        return np.where(self._terms[list_ids] == terms, list_ids, -1)

    def top(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` documents that match a query term and score at least ``threshold``."""
        list_ids, weights, top_k = (
            list_ids[list_ids >= 0],
            weights[list_ids >= 0],
            _TopK(k, threshold, self._ranks),
        )
        max_scores = weights * self._list_maxima[list_ids]
        if max_scores.sum() < threshold - SCORE_TOLERANCE:
            return top_k.places, top_k.scores

        is_rare = self._lagging_row[list_ids] < 0
        sizes = self._sizes[list_ids[is_rare]]
        posting_indices = concat_ranges(self._starts[list_ids[is_rare]], sizes)
        term_scores = self._impacts[posting_indices] * np.repeat(
            weights[is_rare], sizes
        )
        partial_scores = np.bincount(
            self._docs[posting_indices], term_scores, self._by_document.shape[1]
        ).astype(float, copy=False)

        frequent = np.flatnonzero(~is_rare)[np.argsort(max_scores[~is_rare])]
        rows = self._lagging_row[list_ids[frequent]]
        weights = weights[frequent]
        cumulative_bounds = np.cumsum(max_scores[frequent])
        pivots = np.arange(len(self._ranks))
        batch_size = 2 * k
        while len(pivots):
            if top_k.threshold and (
                n_lagging := np.searchsorted(
                    cumulative_bounds, LAGGING_RATIO * top_k.threshold
                )
            ) < len(rows):
                partial_scores += (
                    weights[n_lagging:] @ self._by_document[rows[n_lagging:]]
                )
                rows = rows[:n_lagging]
                weights = weights[:n_lagging]
            upper_bounds = (
                partial_scores[pivots]
                + (weights @ self._block_maxima[rows])[pivots // DOCS_PER_BLOCK]
            )
            candidates = np.flatnonzero(
                upper_bounds > max(top_k.threshold - SCORE_TOLERANCE, 0)
            )
            if len(candidates) > batch_size:
                candidates = candidates[
                    np.argpartition(-upper_bounds[candidates], batch_size)
                ]
            batch = pivots[candidates[:batch_size]]
            pivots = pivots[candidates[batch_size:]]
            top_k.offer(
                batch,
                partial_scores[batch]
                + weights @ self._by_document[rows[:, None], batch],
            )
            self.fully_scored += len(batch)
            batch_size *= 8
        return top_k.places, top_k.scores


class _TopK:
    """Tracks the current top ``k`` documents and the minimum score needed to qualify."""

    def __init__(self, k: int, threshold: float, ranks: np.ndarray):
        self._k, self._ranks = k, ranks
        self.places = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.threshold = threshold

    def offer(self, indices: np.ndarray, raw_scores: np.ndarray) -> None:
        scores = raw_scores.round(SCORE_DECIMALS)
        qualifies = (raw_scores > 0) & (scores >= self.threshold)
        indices = np.concatenate([self.places, indices[qualifies]])
        scores = np.concatenate([self.scores, scores[qualifies]])
        order = np.lexsort((self._ranks[indices], -scores))[: self._k]
        self.places, self.scores = indices[order], scores[order]
        if len(order) == self._k:
            self.threshold = self.scores[-1]


register_pickle_by_value(__name__)
