"""Set similarity join by simultaneous traversal of two signature trees.

Every token that could appear in an intersection is assigned a bit. A leaf is one set's bitmap, and an internal node
holds the OR of its children's bitmaps and the range of their sizes. A node pair is pruned when, given those sizes, its
bitmaps share too few bits to contain a similar pair. No two tokens share a bit, so the overlap between leaves is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from footfall.llm.batches import lengths_to_offsets
from footfall.tasks import register_pickle_by_value

FAN_OUT = 8
WORDS_PER_STEP = 1 << 20


class TreeLevel(NamedTuple):
    """The nodes at one level of a tree. The children of node i start at index ``i * FAN_OUT``."""

    bitmaps: np.ndarray
    smallest: np.ndarray  # Minimum set size in each node's subtree
    largest: np.ndarray  # Maximum leaf bitmap popcount in each node's subtree

    def parents(self) -> TreeLevel:
        starts = np.arange(0, len(self.smallest), FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum
        return TreeLevel(
            *[
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            ]
        )


class SimilarPairs(NamedTuple):
    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


def find_similar_sets(
    tokens: np.ndarray,
    sizes: np.ndarray,
    percent: int,
    left_mask: np.ndarray | None = None,
) -> SimilarPairs:
    """Return the indices of all pairs of sets with a Jaccard similarity of at least ``percent``.

    ``tokens`` holds the concatenated sets, each sorted and non-empty. If ``left_mask`` is given, it splits the sets
    into a left and a right side, and only pairs with one set from each side are considered.
    """
    bitmaps = _build_bitmaps(tokens, sizes, left_mask)
    leaves = TreeLevel(bitmaps, sizes, _count_bits(bitmaps))
    # Sets with the same minimum hash are likely to be similar, so grouping them keeps parent bitmaps sparse.
    order = np.lexsort((sizes, tokens[lengths_to_offsets(sizes)[:-1]]))
    sides = (
        [order]
        if left_mask is None
        else [order[left_mask[order]], order[~left_mask[order]]]
    )
    matches = [(np.zeros(0, np.int64),) * 3]
    if all(map(len, sides)):
        trees = [[TreeLevel(*[values[side] for values in leaves])] for side in sides]
        while any(len(tree[-1].smallest) > 1 for tree in trees):
            for tree in trees:
                tree.append(tree[-1].parents())
        matches += _traverse(trees[0], trees[-1], percent)
    left, right, overlap = map(np.concatenate, zip(*matches))
    return SimilarPairs(sides[0][left], sides[-1][right], overlap)


def label_components(n_nodes: int, edges: SimilarPairs) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    labels = np.arange(n_nodes)
    left = edges.left
    right = edges.right
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _build_bitmaps(
    tokens: np.ndarray, sizes: np.ndarray, left_mask: np.ndarray | None
) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    has_bit = counts > 1
    if left_mask is not None:
        left_counts = np.bincount(codes[left_mask[set_indices]], minlength=len(counts))
        has_bit = (left_counts > 0) & (left_counts < counts)
    set_indices = set_indices[has_bit[codes]]
    bits = (np.cumsum(has_bit) - 1)[codes[has_bit[codes]]]
    bitmaps = np.zeros((len(sizes), has_bit.sum() // 64 + 1), np.uint64)
    word_indices = set_indices * bitmaps.shape[1] + (bits >> 6)
    np.add.at(
        bitmaps.reshape(-1), word_indices, np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    return bitmaps


def _traverse(
    left_tree: list[TreeLevel], right_tree: list[TreeLevel], percent: int
) -> Iterator[SimilarPairs]:
    """Traverse both trees depth first, processing a bounded batch of node pairs per step."""
    pairs_per_step = max(WORDS_PER_STEP // left_tree[0].bitmaps.shape[1], 1)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    root = np.zeros(1, np.int64)
    stack = [(len(left_tree) - 1, root, root)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > pairs_per_step:
            stack.append((level, a[pairs_per_step:], b[pairs_per_step:]))
            a, b = a[:pairs_per_step], b[:pairs_per_step]
        left, right = left_tree[level], right_tree[level]
        common_bits = _count_bits(left.bitmaps[a] & right.bitmaps[b])
        overlap = np.minimum.reduce([common_bits, left.largest[a], right.largest[b]])
        union = (
            np.maximum(left.smallest[a], overlap)
            + np.maximum(right.smallest[b], overlap)
            - overlap
        )
        is_candidate = 100 * overlap >= percent * union
        if level == 0:
            is_candidate &= (a != b) | (left_tree is not right_tree)
            yield SimilarPairs(a[is_candidate], b[is_candidate], overlap[is_candidate])
        elif is_candidate.any():
            a = (a[is_candidate, None] * FAN_OUT + left_child).ravel()
            b = (b[is_candidate, None] * FAN_OUT + right_child).ravel()
            is_valid = (a < len(left_tree[level - 1].smallest)) & (
                b < len(right_tree[level - 1].smallest)
            )
            is_valid &= (a <= b) | (left_tree is not right_tree)
            stack.append((level - 1, a[is_valid], b[is_valid]))


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


register_pickle_by_value(__name__)
