"""K-means over all users, with multiple initializations (starts) and cluster counts sharing each data pass.

Comparing eight cluster counts with ten starts each takes eighty runs. MLlib would execute them sequentially,
with one Spark job per iteration of each. Here fitting has two phases:

1. K-means|| (Bahmani et al., "Scalable K-Means++", 2012) samples candidate centres from all users, in rounds
   that favour points far from the existing candidates, and weights each by the number of users nearest to it.
   Every run picks its initial centres from the candidates using greedy k-means++ (Arthur and Vassilvitskii, 2007).
2. Lloyd iterations then run on all users. One Spark job advances every unconverged run: tasks compute partial
   sums per cluster, these are merged, and only the sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, log

from footfall.functions.columns import DEFAULT_SEED, uniform_hash
from footfall.operators.cluster_model import ClusterModel
from footfall.operators.rfm import RFM_METRICS
from footfall.operators.scaling import ScalingParams, fit_scaling
from footfall.tasks import as_matrix, register_pickle_by_value
from footfall.workspace import materialize

DEFAULT_NUM_STARTS = 10
MAX_ITERATIONS = 300

# A run has converged once the sum of its squared centre shifts is at most this value, in scaled units.
TOLERANCE = 1e-4
FLOAT_NOISE_THRESHOLD = 1e-24

INIT_ROUNDS = 4
CANDIDATES_PER_ROUND = 256

# Partial sums from up to this many tasks are collected directly, which avoids one shuffle per iteration.
MAX_UNMERGED_TASKS = 32

# Breaks ties towards the lower centre index. Far above scaled-distance rounding error, far below real differences.
TIE_BIAS = 1e-13


@dataclass(frozen=True)
class KMeansFit:
    """A fitted model, its cluster sizes, its inertia in scaled units, and whether all runs converged."""

    model: ClusterModel
    sizes: tuple[int, ...]
    inertia: float
    settled: bool


def fit_kmeans(
    users: DataFrame,
    n_clusters: int = 5,
    features: Sequence[str] = RFM_METRICS,
    starts: int = DEFAULT_NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    tolerance: float = TOLERANCE,
) -> KMeansFit:
    """Return the best of ``starts`` runs on standardized features. Clusters are numbered in order of their centres."""
    return fit_kmeans_models(
        users, [n_clusters], features, starts, max_iterations, seed, tolerance
    )[n_clusters]


def fit_kmeans_models(
    users: DataFrame,
    cluster_counts: Iterable[int],
    features: Sequence[str] = RFM_METRICS,
    starts: int = DEFAULT_NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    tolerance: float = TOLERANCE,
) -> dict[int, KMeansFit]:
    """Fit k-means for several cluster counts at once. ``users`` is read twice and should be materialized."""
    cluster_counts = list(cluster_counts)
    if min(cluster_counts, default=0) < 1 or starts < 1:
        raise ValueError("K-means needs at least one cluster and one start")
    scaling = fit_scaling(users, features)
    with _cache_weighted_points(users, scaling) as points:
        initial_centres = _init_starting_centres(
            points, scaling, cluster_counts, starts, seed
        )
        fits = _run_lloyd(points, scaling, initial_centres, max_iterations, tolerance)
    return {
        k: _select_best_fit([fit for fit in fits if len(fit.sizes) == k])
        for k in cluster_counts
    }


def warm_start_kmeans(
    users: DataFrame,
    centres: Sequence[Sequence[float]],
    features: Sequence[str] = RFM_METRICS,
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansFit:
    """Iterate from existing centres, given in unscaled feature units, until no user changes cluster.

    Cluster IDs are preserved, and the centre of an empty cluster is left unchanged.
    """
    scaling = fit_scaling(users, features)
    initial_centres = ClusterModel(scaling, tuple(map(tuple, centres))).scaled_centres()
    with _cache_weighted_points(users, scaling) as points:
        return _run_lloyd(
            points, scaling, [initial_centres], max_iterations, FLOAT_NOISE_THRESHOLD
        )[0]


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    offsets = (centres**2).sum(axis=1) + TIE_BIAS * np.arange(len(centres))
    return (points @ (-2 * centres.T) + offsets).argmin(axis=1)


def _select_best_fit(fits: Sequence[KMeansFit]) -> KMeansFit:
    # Round the inertia so floating-point noise in a distributed sum can't decide between equally good runs.
    best = min(fits, key=lambda fit: (fit.sizes.count(0), float(f"{fit.inertia:.9g}")))
    return replace(best, settled=all(fit.settled for fit in fits))


@contextmanager
def _cache_weighted_points(
    users: DataFrame, scaling: ScalingParams
) -> Iterator[DataFrame]:
    """Yield the distinct feature rows with their user count as ``weight``, cached and backed by a checkpoint."""
    points = materialize(
        users.groupBy(*scaling.features).agg(count("*").alias("weight"))
    ).persist()
    try:
        yield points
    finally:
        points.unpersist()


def _init_starting_centres(
    points: DataFrame,
    scaling: ScalingParams,
    cluster_counts: Sequence[int],
    starts: int,
    seed: int,
) -> list[np.ndarray]:
    """Return scaled initial centres for every cluster count, deduplicating identical initializations."""
    candidates = np.zeros((1, len(scaling.features)))
    for round_index in range(INIT_ROUNDS):
        sampled = _sample_by_distance(
            points,
            scaling,
            candidates,
            max(CANDIDATES_PER_ROUND, *cluster_counts),
            seed + round_index,
        )
        candidates = np.vstack([candidates, sampled])
    sums = _cluster_sums(
        _scale_points(points, scaling), scaling.features, {0: candidates}
    )[0]
    if not len(sums := sums[sums[:, 0] > 0]):
        return [np.zeros((k, len(scaling.features))) for k in cluster_counts]

    # Replace each candidate with the mean of its users, rounded because the last digits vary with summation order.
    means = (sums[:, 2:] / sums[:, :1]).round(9)
    weights = sums[:, 0]
    initializations = [
        _kmeans_plus_plus(means, weights, k, np.random.default_rng([seed, run_id, k]))
        for k in cluster_counts
        for run_id in range(starts)
    ]
    return [
        np.array(centres)
        for centres in sorted(
            {tuple(sorted(map(tuple, init.round(12)))) for init in initializations}
        )
    ]


def _sample_by_distance(
    points: DataFrame,
    scaling: ScalingParams,
    candidates: np.ndarray,
    sample_size: int,
    seed: int,
) -> np.ndarray:
    """Sample ``sample_size`` scaled points, weighted by user count times squared distance to the nearest candidate.

    Uses weighted sampling with exponential keys, which needs no total weight and is independent of partitioning.
    """
    features = scaling.features

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch, features)
            priority = ((rows - candidates[nearest_centre(rows, candidates)]) ** 2).sum(
                axis=1
            ) * batch["luck"].to_numpy()
            top_indices = np.argsort(-priority)[:sample_size]
            yield batch.select(features).append_column(
                "speed", pa.array(priority)
            ).take(top_indices[priority[top_indices] > 0])

    random_weight = (col("weight") / -log(uniform_hash(seed, *features))).alias("luck")
    scaled = points.select(*scaling.columns(), random_weight)
    batch_samples = scaled.mapInArrow(
        sample_partition, scaled.withColumnRenamed("luck", "speed").schema
    )
    sampled = (
        batch_samples.orderBy(desc("speed"), *features)
        .limit(sample_size)
        .select(*features)
    )
    return np.array(sampled.collect()).reshape(-1, len(features))


def _scale_points(points: DataFrame, scaling: ScalingParams) -> DataFrame:
    return points.select(*scaling.columns(), col("weight").cast("double"))


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ followed by Lloyd iterations on the weighted candidates."""
    selected = []
    min_sq_distances = np.full(len(points), np.inf)
    for _ in range(k):
        sampling_weights = (
            weights * min_sq_distances
            if selected and min_sq_distances.any()
            else weights
        )
        trials = points[
            rng.choice(
                len(points),
                2 + int(np.log(k)) if selected else 1,
                p=sampling_weights / sampling_weights.sum(),
            )
        ]
        trial_sq_distances = np.minimum(
            min_sq_distances, ((points - trials[:, None]) ** 2).sum(axis=2)
        )
        best = (trial_sq_distances @ weights).argmin()
        selected.append(trials[best])
        min_sq_distances = trial_sq_distances[best]

    centres = np.array(selected)
    for _ in range(MAX_ITERATIONS):
        sums = _sum_by_cluster(
            nearest_centre(points, centres), k, [weights, *(points.T * weights)]
        )
        centres, previous_centres = (
            _compute_cluster_means(centres, sums[:, 0], sums[:, 1:]),
            centres,
        )
        if np.array_equal(centres, previous_centres):
            break
    return centres


def _run_lloyd(
    points: DataFrame,
    scaling: ScalingParams,
    starts: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm on all points, for all initializations at once."""
    scaled = _scale_points(points, scaling)
    running = dict(enumerate(starts))
    fits = {}
    for iteration in range(max_iterations + 1):
        for run_id, sums in _cluster_sums(scaled, scaling.features, running).items():
            centres, sizes = running.pop(run_id), sums[:, 0]
            new_centres = _compute_cluster_means(centres, sizes, sums[:, 2:])
            converged = bool(((new_centres - centres) ** 2).sum() <= tolerance)
            if converged or iteration == max_iterations:
                model = ClusterModel.from_scaled(scaling, centres)
                fits[run_id] = KMeansFit(
                    model, tuple(map(int, sizes)), float(sums[:, 1].sum()), converged
                )
            else:
                running[run_id] = new_centres
        if not running:
            break
    return [fits[run_id] for run_id in sorted(fits)]


def _cluster_sums(
    scaled: DataFrame, features: Sequence[str], running: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Aggregate all runs in one pass. Each cluster's row holds its user count, inertia and feature sums."""
    fields = [
        "users",
        "inertia",
        *[f"sum_{position}" for position in range(len(features))],
    ]
    centre_sets = list(running.values())
    bounds = np.cumsum(list(map(len, centre_sets)))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((bounds[-1], len(fields)))
        for batch in batches:
            points, weights = as_matrix(batch, features), batch["weight"].to_numpy()
            sums += np.vstack(
                [
                    _compute_cluster_stats(points, weights, centres)
                    for centres in centre_sets
                ]
            )
        yield pa.record_batch([np.arange(len(sums)), *sums.T], ["slot", *fields])

    partial_sums = scaled.mapInArrow(
        aggregate_partition,
        ", ".join(["slot bigint", *[f"{name} double" for name in fields]]),
    )
    if scaled.rdd.getNumPartitions() > MAX_UNMERGED_TASKS:
        partial_sums = partial_sums.groupBy("slot").sum(*fields)
    sums = np.zeros((bounds[-1], len(fields)))
    for slot, *values in partial_sums.collect():
        sums[slot] += values
    return dict(zip(running, np.split(sums, bounds[:-1])))


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    labels = nearest_centre(points, centres)
    residuals = points - centres.take(labels, axis=0)
    sq_distances = np.einsum("ij,ij->i", residuals, residuals)
    return _sum_by_cluster(
        labels, len(centres), [weights, weights * sq_distances, *(points.T * weights)]
    )


def _sum_by_cluster(
    labels: np.ndarray, k: int, columns: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack([np.bincount(labels, column, k) for column in columns])


def _compute_cluster_means(
    centres: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


register_pickle_by_value(__name__)
