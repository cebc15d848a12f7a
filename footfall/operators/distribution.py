"""Exact ranks and quantiles without shuffling an entire column to a single task.

Spark's ``percentile``, ``median`` and unpartitioned windows all move a group's values to one task. This module
instead aggregates by value, range-partitions the distinct values, and computes each global rank as the rank
within the partition plus the total size of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from footfall.frames import union_by_name
from footfall.workspace import materialize


def unpivot_metrics(
    df: DataFrame, metrics: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric ``metrics`` columns to long format (``metric``, ``value``), keeping ``id_columns``."""
    numeric_df = df.select(
        *id_columns, *[col(metric).cast("double") for metric in metrics]
    )
    return numeric_df.unpivot(list(id_columns), list(metrics), "metric", "value")


def value_distribution(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct ``value``, excluding null and NaN.

    ``n`` is the row count (or sum of ``weight``) for the value, ``n_below`` is the total for smaller values and
    ``n_total`` is the group total. ``value_rank`` is the dense rank, from 1 to the group's ``distinct_values``.
    """
    counts = (
        df.filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy(*by, "value")
        .agg((F.sum(weight) if weight else count("*")).alias("n"))
    )
    # Range boundaries are sampled, so materialize to ensure both branches of the plan see the same partitioning.
    partitioned = materialize(
        counts.repartitionByRange(*by, "value").withColumn(
            "_range", spark_partition_id()
        )
    )

    # This window processes one row per range partition, regardless of the number of values.
    range_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_sizes = partitioned.groupBy(*by, "_range").agg(
        F.sum("n").alias("n"), count("*").alias("values")
    )
    partition_offsets = partition_sizes.withColumns(
        {
            "n": F.sum("n").over(preceding_window),
            "values": F.sum("values").over(preceding_window),
            "n_total": F.sum("n").over(full_window),
            "distinct_values": F.sum("values").over(full_window),
        }
    )
    # Each partition's offset row has a null value, so it sorts first and seeds the running totals.
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = union_by_name(
        [partition_offsets, partitioned.withColumn("values", lit(1))]
    ).select(
        *by,
        "value",
        "n",
        (F.sum("n").over(running_window) - col("n")).alias("n_below"),
        F.max("n_total").over(running_window).alias("n_total"),
        F.sum("values").over(running_window).alias("value_rank"),
        F.max("distinct_values").over(running_window).alias("distinct_values"),
    )
    return running_totals.filter("value IS NOT NULL")


def quantile(probability: float) -> Column:
    """Return an aggregate expression for the linearly interpolated quantile of a ``value_distribution`` group."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {probability}")
    # Use integer arithmetic to avoid floating-point error when the quantile falls exactly on a value.
    numerator, denominator = (
        Fraction(probability).limit_denominator(1_000_000).as_integer_ratio()
    )
    position = f"((n_total - 1) * {numerator})"
    lower = (
        f"max(value) FILTER (WHERE n > 0 AND n_below <= {position} div {denominator})"
    )
    upper = f"max(value) FILTER (WHERE n > 0 AND n_below <= {position} div {denominator} + 1)"
    return expr(
        f"{lower} + ({upper} - {lower}) * (max({position} % {denominator}) / {denominator})"
    )


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return the linearly interpolated quantile of a column, or None if it has no values."""
    return (
        value_distribution(unpivot_metrics(df, [column]), ["metric"])
        .agg(quantile(probability))
        .first()[0]
    )
