"""Isolation forest (Liu, Ting and Zhou, 2008): anomalous users take fewer random splits to isolate.

Spark samples the training users, tasks build the trees in parallel, and users are scored without a shuffle.
The model size depends only on its parameters: about 1 MB by default. Splits are uniform within a feature's
range, so feature scaling is unnecessary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pandas_udf,
    struct,
    when,
)

from footfall.functions.columns import DEFAULT_SEED, quoted
from footfall.functions.numbers import rounded_percent
from footfall.operators.distribution import exact_quantile
from footfall.operators.sampling import sample_by_key
from footfall.tasks import as_matrix, run_parallel_on_sample, register_pickle_by_value
from footfall.workspace import materialize

NUM_TREES = 100
USERS_PER_TREE = 256
TRAINING_TASKS = 8

OUTLIER, INLIER = -1, 1

TREE_SCHEMA = (
    "tree bigint, features array<bigint>, thresholds array<double>, paths array<double>"
)


@dataclass(frozen=True)
class ForestResult:
    """All users with their ``anomaly_score`` and ``anomaly`` label, and the features used for training."""

    scored: DataFrame
    features: tuple[str, ...]

    def outliers(self) -> DataFrame:
        return self.scored.where(col("anomaly") == OUTLIER)

    def metrics(self) -> DataFrame:
        """Return one row with ``total_users``, ``anomalies_found``, ``anomaly_rate`` (%) and ``features_used``."""
        user_count = count("*")
        anomaly_count = count_if(col("anomaly") == OUTLIER)
        return self.scored.agg(
            user_count.alias("total_users"),
            anomaly_count.alias("anomalies_found"),
            rounded_percent(anomaly_count, user_count).alias("anomaly_rate"),
            lit(", ".join(self.features)).alias("features_used"),
        )


def run_isolation_forest(
    users: DataFrame,
    features: Sequence[str],
    contamination: float = 0.1,
    num_trees: int = NUM_TREES,
    users_per_tree: int = USERS_PER_TREE,
    seed: int = DEFAULT_SEED,
) -> ForestResult:
    """Score each user from -1 (anomalous) to 0, and flag those strictly below the ``contamination`` quantile.

    Features absent from ``users`` are skipped, and missing values are treated as 0. Users with identical features
    get the same score, so fewer than the requested fraction may be flagged. ``users`` should be materialized.
    """
    used_features = tuple(name for name in features if name in users.columns)
    if not used_features:
        raise ValueError(
            f"None of the features {list(features)} is among the columns {users.columns}"
        )
    inputs = {
        f"x{i}": expr(f"coalesce(nanvl(double({quoted(name)}), 0), 0)")
        for i, name in enumerate(used_features)
    }
    input_names = list(inputs)

    def build_trees(task_id: int, rows: pa.Table) -> pa.Table:
        pool = as_matrix(rows, input_names)
        tree_rows = []
        for tree_id in range(task_id, num_trees, TRAINING_TASKS):
            rng = np.random.default_rng([seed, tree_id])
            sample = rng.choice(pool, min(users_per_tree, len(pool)), replace=False)
            tree_rows.append({"tree": tree_id, **_build_tree(sample, rng)})
        return pa.Table.from_pylist(tree_rows)

    # A subsample of a random sample is still random, so the trees share one pool large enough for all of them.
    pool = (
        sample_by_key(users, num_trees * users_per_tree, seed=seed)
        .withColumns(inputs)
        .select(*input_names)
    )
    tree_rows = sorted(
        run_parallel_on_sample(
            pool, min(num_trees, TRAINING_TASKS), build_trees, TREE_SCHEMA
        ).collect()
    )
    forest = users.sparkSession.sparkContext.broadcast(
        [[np.array(field) for field in row[1:]] for row in tree_rows]
    )

    @pandas_udf("double")
    def score(points: pd.DataFrame) -> pd.Series:
        matrix = np.ascontiguousarray(points, dtype=np.float64)
        return pd.Series(
            -np.exp2(
                -sum(_relative_path_lengths(matrix, *tree) for tree in forest.value)
                / num_trees
            )
        )

    feature_struct = struct(*[column.alias(name) for name, column in inputs.items()])
    scored = materialize(users.withColumn("anomaly_score", score(feature_struct)))
    threshold = exact_quantile(scored, "anomaly_score", contamination)
    label = when(col("anomaly_score") < threshold, OUTLIER).otherwise(INLIER)
    return ForestResult(scored.withColumn("anomaly", label), used_features)


def average_path(points: int) -> float:
    """Return the average path length needed to isolate one point in a sample of size ``points``."""
    if points <= 2:
        return max(points - 1.0, 0.0)
    return 2 * (math.log(points - 1) + np.euler_gamma) - 2 * (points - 1) / points


def _build_tree(sample: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Build one complete tree in binary heap layout: node i (1-based) has children 2i and 2i + 1.

    An unsplit node routes all points left, so they all reach the same depth and traversal can be vectorized.
    ``paths`` holds the leaf path lengths, normalized by the average path length for the sample size.
    """
    height = math.ceil(math.log2(max(len(sample), 2)))
    num_leaves = 2**height
    features = np.zeros(num_leaves, np.int64)
    thresholds = np.full(num_leaves, np.inf)
    paths = np.ones(num_leaves)
    stack = [(1, 0, sample)] if len(sample) > 1 else []
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == height or not len(splittable_features):
            leaf = (node << (height - depth)) - num_leaves
            paths[leaf] = (depth + average_path(len(points))) / average_path(
                len(sample)
            )
            continue
        feature = features[node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        max_threshold = np.nextafter(high[feature], -np.inf)
        thresholds[node] = min(rng.uniform(low[feature], high[feature]), max_threshold)
        right_mask = points[:, feature] > thresholds[node]
        stack += [
            (2 * node, depth + 1, points[~right_mask]),
            (2 * node + 1, depth + 1, points[right_mask]),
        ]
    return {"features": features, "thresholds": thresholds, "paths": paths}


def _relative_path_lengths(
    points: np.ndarray, features: np.ndarray, thresholds: np.ndarray, paths: np.ndarray
) -> np.ndarray:
    row_offsets = np.arange(0, points.size, points.shape[1])
    nodes = np.ones(len(points), np.int64)
    for _ in range(len(paths).bit_length() - 1):
        nodes = 2 * nodes + (
            points.take(row_offsets + features.take(nodes)) > thresholds.take(nodes)
        )
    return paths.take(nodes - len(paths))


register_pickle_by_value(__name__)
