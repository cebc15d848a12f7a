"""Cluster assignment, summary statistics and persistence for a fitted cluster model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, expr, get, lit

from footfall.frames import create_literal_df
from footfall.functions.columns import quoted
from footfall.functions.numbers import round_half_even
from footfall.operators.rfm import RFM_METRICS
from footfall.operators.scaling import ScalingParams
from footfall.sources.files import Store, escape_glob

# Decimal places kept in a fitted centre, for a feature with a standard deviation between 1 and 10.
CENTRE_DIGITS = 11

MODEL_SCHEMA = "features array<string>, means array<double>, divisors array<double>, centres array<array<double>>"


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres in original feature units, with the scaling parameters used to compute distances."""

    scaling: ScalingParams
    centres: tuple[tuple[float, ...], ...]

    @classmethod
    def from_scaled(cls, scaling: ScalingParams, centres: np.ndarray) -> ClusterModel:
        """Build a model from scaled centres, rounding off floating-point noise that depends on summation order."""
        digits = [
            CENTRE_DIGITS - math.floor(math.log10(divisor))
            for divisor in scaling.divisors
        ]
        unscaled = (centres * scaling.divisors + scaling.means).tolist()
        return cls(
            scaling, tuple(tuple(map(round, centre, digits)) for centre in unscaled)
        )

    def scaled_centres(self) -> np.ndarray:
        return (np.array(self.centres) - self.scaling.means) / self.scaling.divisors


def assign(users: DataFrame, model: ClusterModel | None) -> DataFrame:
    """Assign each user to the nearest ``cluster`` and add the scaled ``distance``. Ties go to the lowest index."""
    if model is None:
        raise ValueError(
            "No cluster model was given; fit one with fit_kmeans or read one with load_model"
        )
    scaling = model.scaling

    def squared_distance_sql(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow(({quoted(name)} - ({float(coordinate)}D)) / {float(divisor)}D, 2)"
            for name, coordinate, divisor in zip(
                scaling.features, centre, scaling.divisors, strict=True
            )
        )

    squared_distances = array(
        *[expr(squared_distance_sql(centre)) for centre in model.centres]
    )
    assignment_columns = {
        "cluster": expr("int(array_position(_squares, array_min(_squares)) - 1)"),
        "distance": expr("sqrt(array_min(_squares))"),
    }
    return (
        users.withColumn("_squares", squared_distances)
        .withColumns(assignment_columns)
        .drop("_squares")
    )


def add_centres(clustered: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the centre of each row's ``cluster`` as ``centre_<feature>`` columns."""
    centres_by_feature = zip(model.scaling.features, zip(*model.centres))
    return clustered.withColumns(
        {
            f"centre_{name}": get(lit(list(map(float, values))), "cluster")
            for name, values in centres_by_feature
        }
    )


def describe_clusters(
    clustered: DataFrame, features: Sequence[str] = RFM_METRICS
) -> DataFrame:
    """Return each cluster's feature means, rounded to 2 decimal places, and its ``user_count``."""
    means = [round_half_even(avg(name)).alias(f"avg_{name}") for name in features]
    return clustered.groupBy("cluster").agg(*means, count("*").alias("user_count"))


def save_model(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Save the model as a single-row Parquet table, overwriting any existing model."""
    scaling = model.scaling
    row = [
        list(scaling.features),
        list(scaling.means),
        list(scaling.divisors),
        list(map(list, model.centres)),
    ]
    Store(spark, path).check_replaceable(path)
    create_literal_df(spark, [row], MODEL_SCHEMA).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> ClusterModel:
    """Load a model written by ``save_model``."""
    row = (
        Store(spark, path).exists(path)
        and spark.read.schema(MODEL_SCHEMA).parquet(escape_glob(path)).first()
    )
    if not row or row.centres is None:
        raise FileNotFoundError(f"No cluster model is stored at {path}")
    scaling = ScalingParams(tuple(row.features), tuple(row.means), tuple(row.divisors))
    return ClusterModel(scaling, tuple(map(tuple, row.centres)))
