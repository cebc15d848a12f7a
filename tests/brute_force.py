"""Naive reference implementations of algorithms that can't be expressed in SQL."""

import math

import numpy as np


def standardize(points: np.ndarray, by: np.ndarray | None = None) -> np.ndarray:
    by = points if by is None else by
    return (points - by.mean(axis=0)) / np.where(by.std(axis=0) > 0, by.std(axis=0), 1)


def assign_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)


def compute_cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def reference_kmeans(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = None
    while not np.array_equal(labels, labels := assign_nearest_centres(points, centres)):
        centres = np.array(
            [
                points[labels == label].mean(axis=0) if label in labels else centre
                for label, centre in enumerate(centres)
            ]
        )
    return centres, labels


def best_reference_inertia(points: np.ndarray, k: int, tries: int = 30) -> float:
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(tries):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            squared_distances = (
                (points - centres[assign_nearest_centres(points, centres)]) ** 2
            ).sum(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        centres, labels = reference_kmeans(points, centres)
        best_inertia = min(best_inertia, ((points - centres[labels]) ** 2).sum())
    return best_inertia


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        num_peers = (labels == label).sum() - 1
        intra_distance = distances[labels == label].sum() / max(num_peers, 1)
        inter_distance = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if num_peers
            else 0
        )
    return float(np.mean(scores))


def expected_forest_scores(points: np.ndarray, num_trees: int = 300) -> np.ndarray:
    rng = np.random.default_rng(0)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def average_path_length(n):
        return (
            n - 1
            if n <= 2
            else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        )

    def accumulate_path_lengths(sample, indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not splittable_features.size:
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, feature], threshold)],
                indices[compare(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        accumulate_path_lengths(
            rng.permutation(points)[:sample_size], np.arange(len(points)), 0
        )
    return -(2 ** (-path_lengths / num_trees / average_path_length(sample_size)))


def ks_statistic(sample_a, sample_b) -> float:
    sample_a, sample_b = np.sort(sample_a), np.sort(sample_b)
    values = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(sample, values, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())
