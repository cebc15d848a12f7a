"""Sample representativeness checks: Kolmogorov-Smirnov (KS) tests, and drift of means and medians."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bround,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    isnotnull,
    lit,
    when,
)

from footfall.frames import join_null_safe, union_by_name
from footfall.functions.numbers import (
    kolmogorov_tail,
    percent,
    round_half_even,
    rounded_percent,
)
from footfall.operators.distribution import (
    unpivot_metrics,
    quantile,
    value_distribution,
)
from footfall.reporting import log_summary

log = logging.getLogger(__name__)

SIGNIFICANCE_LEVEL = 0.05

KS_TEST_COLUMNS = ("ks_statistic", "p_value", "is_representative")
DRIFT_COLUMNS = (
    "full_mean",
    "sample_mean",
    "full_median",
    "sample_median",
    "mean_diff_pct",
    "median_diff_pct",
)


def ks_test(
    full: DataFrame, sample: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a two-sided, two-sample KS test on ``column`` for each group that has values in both inputs.

    Returns ``full_size``, ``sample_size``, the exact ``ks_statistic``, its asymptotic ``p_value`` and
    ``is_representative``.
    """
    value = col(column).cast("double").alias("value")
    ecdfs = _compute_ecdfs(full.select(*by, value), sample.select(*by, value), by)
    max_distances = (
        _compute_ecdf_distances(ecdfs, by)
        .groupBy(*by)
        .agg(
            F.max("full_size").alias("full_size"),
            F.sum("n").alias("sample_size"),
            F.max("gap").alias("gap"),
        )
    )
    return (
        max_distances.filter("full_size > 0")
        .withColumns(_ks_result_columns())
        .drop("gap")
    )


def compare_samples(
    full: DataFrame,
    samples: DataFrame,
    metrics: Sequence[str],
    sample_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per sample and ``metric`` with sizes, the KS test result and verdict, and mean and median drift.

    The ``sample_by`` columns identify each sample; ``full`` is ranked once for all of them. Metrics missing from
    either input are skipped and nulls are ignored. If either side has no values, the verdict is ``Insufficient data``.
    """
    metrics = [
        metric
        for metric in metrics
        if metric in full.columns and metric in samples.columns
    ]
    if not metrics:
        raise ValueError("The table and its sample share none of the metrics")
    keys = [*sample_by, "metric"]
    ecdfs = _compute_ecdfs(
        unpivot_metrics(full, metrics),
        unpivot_metrics(samples, metrics, sample_by),
        ["metric"],
        sample_by,
    )
    full_stats = ecdfs.filter("NOT in_sample").groupBy("metric").agg(*_figures("full"))
    sample_stats = (
        _compute_ecdf_distances(ecdfs, ["metric"])
        .groupBy(*keys)
        .agg(*_figures("sample"), F.max("gap").alias("gap"))
    )
    expected_keys = (
        samples.groupBy(*sample_by)
        .count()
        .select(*sample_by, explode(lit(metrics)).alias("metric"))
    )
    stats = join_null_safe(expected_keys, sample_stats, keys, "left").join(
        full_stats, "metric", "left"
    )

    ks_results = stats.fillna(0, ["full_size", "sample_size"]).withColumns(
        _ks_result_columns()
    )
    verdict = expr(
        "CASE WHEN gap IS NULL THEN 'Insufficient data' "
        "WHEN is_representative THEN 'REPRESENTATIVE' ELSE 'NOT REPRESENTATIVE' END"
    )
    ks_summary = when(
        isnotnull("gap"), format_string("KS=%.6f, p=%.6f", "ks_statistic", "p_value")
    )
    return ks_results.select(
        *keys,
        "sample_size",
        "full_size",
        rounded_percent(col("sample_size"), col("full_size")).alias("sample_rate_pct"),
        *KS_TEST_COLUMNS,
        verdict.alias("verdict"),
        concat_ws(" → ", ks_summary, verdict).alias("interpretation"),
        bool_and("is_representative")
        .over(Window.partitionBy(*sample_by))
        .alias("all_representative"),
        *_drift_columns("mean"),
        *_drift_columns("median"),
    )


def log_sample_comparison(
    comparison: DataFrame, title: str, sample_by: Sequence[str] = ()
) -> bool:
    """Log the output of ``compare_samples`` and warn about unrepresentative samples. Return True if there are none."""
    log_columns = [
        "metric",
        "interpretation",
        "mean_diff_pct",
        "median_diff_pct",
        "is_representative",
    ]
    failed = [
        row
        for row in log_summary(title, comparison.select(*sample_by, *log_columns))
        if not row.is_representative
    ]
    for row in failed:
        sample_label = " ".join([title, *(str(row[key]) for key in sample_by)])
        log.warning(
            "%s is not representative in %s; continuing", sample_label, row.metric
        )
    return not failed


def _compute_ecdfs(
    full: DataFrame,
    samples: DataFrame,
    by: Sequence[str],
    sample_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the empirical CDFs of the full dataset and all samples together.

    Sampled values are also added to the full dataset with zero weight, so its ECDF is evaluated at those values.
    """
    weighted_dfs = [
        full.selectExpr("*", "false AS in_sample", "1 AS weight"),
        samples.drop(*sample_by).selectExpr("*", "false AS in_sample", "0 AS weight"),
        samples.selectExpr("*", "true AS in_sample", "1 AS weight"),
    ]
    return value_distribution(
        union_by_name(weighted_dfs), [*by, "in_sample", *sample_by], "weight"
    )


def _compute_ecdf_distances(ecdfs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each sampled value with ``gap``, the larger of the ECDF distances at and just below that value.

    A sample's ECDF is constant between sampled values, so the maximum distance occurs at one of these points.
    """
    full_ecdf = ecdfs.filter("NOT in_sample").select(
        *by,
        "value",
        expr("n_total AS full_size"),
        expr("try_divide(n_below, n_total) AS full_below"),
        expr("try_divide(n_below + n, n_total) AS full_up_to"),
    )
    distance = expr(
        "greatest(abs(n_below / n_total - full_below), abs((n_below + n) / n_total - full_up_to))"
    )
    return join_null_safe(
        ecdfs.filter("in_sample"), full_ecdf, [*by, "value"]
    ).withColumn("gap", distance)


def _figures(prefix: str) -> list[Column]:
    return [
        F.sum("n").alias(f"{prefix}_size"),
        expr("try_divide(sum(value * n), sum(n))").alias(f"{prefix}_mean"),
        quantile(0.5).alias(f"{prefix}_median"),
    ]


def _ks_result_columns() -> dict[str, Column]:
    scaled_statistic = expr(
        "gap * sqrt(try_divide(double(full_size) * sample_size, full_size + sample_size))"
    )
    p_value = kolmogorov_tail(coalesce(scaled_statistic, lit(0.0)))
    return {
        "ks_statistic": round_half_even(coalesce("gap", lit(0.0)), 6),
        "p_value": bround(p_value, 6),
        "is_representative": p_value > SIGNIFICANCE_LEVEL,
    }


def _drift_columns(statistic: str) -> list[Column]:
    full = col(f"full_{statistic}")
    sample = col(f"sample_{statistic}")
    diff_pct = when(sample.isNotNull() & (full == 0), 0.0).otherwise(
        percent(F.abs(sample - full), full)
    )
    return [
        round_half_even(full).alias(f"full_{statistic}"),
        round_half_even(sample).alias(f"sample_{statistic}"),
        round_half_even(diff_pct).alias(f"{statistic}_diff_pct"),
    ]
