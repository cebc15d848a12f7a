"""Z-score outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide, when

from footfall.frames import attach_group_stats, broadcast_if_small
from footfall.functions.numbers import is_finite
from footfall.workspace import materialize

OUTLIER_SIGMAS = 3.0


def compute_moments(df: DataFrame, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``count``, ``mean`` and sample standard deviation ``std`` of the finite values in each group.

    A constant group gets its exact value as the mean and a ``std`` of 0, so rounding errors can't create outliers.
    """
    # A filter here would be pushed down to the scan and prevent Spark from reusing that scan in other branches.
    value = when(is_finite(col(metric)), col(metric).cast("double"))
    is_constant = (F.min(value) == F.max(value)) & (count(value) > 1)
    return df.groupBy(*by).agg(
        count(value).alias("count"),
        when(is_constant, F.min(value)).otherwise(avg(value)).alias("mean"),
        when(is_constant, 0.0).otherwise(stddev_samp(value)).alias("std"),
    )


def merge_moments(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ungrouped ``compute_moments`` results (Chan, Golub and LeVeque, 1979)."""
    within_sum_squares = "coalesce(sum((count - 1) * std * std), 0)"
    between_sum_squares = "pow(max(mean) - min(mean), 2) * min(count) * try_divide(max(count), sum(count))"
    return left.unionByName(right).selectExpr(
        "sum(count) AS count",
        "IF(min(mean) = max(mean), min(mean), try_divide(sum(count * mean), sum(count))) AS mean",
        f"sqrt(try_divide({within_sum_squares} + {between_sum_squares}, sum(count) - 1)) AS std",
    )


def outliers(
    df: DataFrame,
    metric: str,
    sigmas: float = OUTLIER_SIGMAS,
    by: Sequence[str] = (),
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return each group's outliers (see ``filter_zscore_outliers``), with the group's mean as ``group_mean``.

    ``figures`` is an optional ``compute_moments`` result to use as the baseline instead of the moments of ``df``.
    """
    figures = compute_moments(df, metric, by) if figures is None else figures
    group_stats = figures.select(
        *by, col("mean").alias("group_mean"), col("std").alias("_std")
    )
    if by:
        group_stats = broadcast_if_small(materialize(group_stats))
    return filter_zscore_outliers(
        attach_group_stats(df, group_stats, by),
        metric,
        col("group_mean"),
        col("_std"),
        sigmas,
    ).drop("_std")


def filter_zscore_outliers(
    df: DataFrame,
    metric: str,
    mean: Column,
    std: Column,
    sigmas: float = OUTLIER_SIGMAS,
) -> DataFrame:
    """Return rows strictly more than ``sigmas`` standard deviations from ``mean``; none if ``std`` is 0 or null.

    Adds ``anomaly_type`` (too_low or too_high) and ``deviation``, the absolute z-score.
    The filter is stateless, so it also works on streaming DataFrames.
    """
    value = col(metric)
    distance = F.abs(value - mean)
    direction = when(value < mean, "too_low").otherwise("too_high")
    outlier_rows = df.filter(is_finite(value) & (std > 0) & (distance > std * sigmas))
    return outlier_rows.withColumns(
        {"anomaly_type": direction, "deviation": try_divide(distance, std)}
    )
