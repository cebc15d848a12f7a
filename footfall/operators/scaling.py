"""Feature standardization (z-score scaling)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when


@dataclass(frozen=True)
class ScalingParams:
    """Per-feature means and divisors used for standardization."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    divisors: tuple[float, ...]

    def columns(self, suffix: str = "") -> list[Column]:
        """Return the scaled feature columns, with ``suffix`` appended to each name."""
        return [
            ((col(name) - mean) / divisor).alias(name + suffix)
            for name, mean, divisor in zip(self.features, self.means, self.divisors)
        ]


def fit_scaling(df: DataFrame, features: Sequence[str]) -> ScalingParams:
    """Fit scaling parameters from the mean and population standard deviation. Constant features scale to exactly 0."""
    means, divisors = [], []
    for name in features:
        # Floating-point error can give a constant feature a tiny standard deviation; dividing by it would amplify noise.
        has_variance = F.min(name) < F.max(name)
        means.append(coalesce(when(has_variance, avg(name)), F.min(name), lit(0.0)))
        divisors.append(when(has_variance, stddev_pop(name)).otherwise(1.0))
    means, divisors = df.agg(array(*means), array(*divisors)).first()
    return ScalingParams(tuple(features), tuple(means), tuple(divisors))
