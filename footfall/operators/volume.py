"""Event volume time series and anomaly detection with rolling bands."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from footfall.frames import explode_range
from footfall.functions.grains import resolve_grain

ROLLING_WINDOW_BUCKETS = 7
BAND_SIGMAS = 3.0


def count_events_by_bucket(
    events: DataFrame, grain: str | timedelta = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Count ``events`` per non-empty time ``bucket``, grouped by the ``by`` columns."""
    time_grain = resolve_grain(grain)
    counts = events.groupBy(
        *by, time_grain.number(col("timestamp")).alias("number")
    ).agg(count("*").alias("events"))
    return counts.select(*by, time_grain.label(col("number")).alias("bucket"), "events")


def gap_free(
    counts: DataFrame, grain: str | timedelta = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill missing buckets between each series' first and last non-empty bucket.

    ``counts`` is the output of ``count_events_by_bucket`` at this grain or a finer one.
    """
    time_grain = resolve_grain(grain)
    nonzero_counts = counts.filter("events > 0").select(
        *by, time_grain.number(col("bucket")).alias("number"), "events"
    )
    bucket_ranges = nonzero_counts.groupBy(*by).agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    time_spine = explode_range(bucket_ranges, col("first"), col("last"), "number")
    zero_counts = time_spine.select(*by, "number", lit(0).alias("events"))
    series = (
        nonzero_counts.unionByName(zero_counts)
        .groupBy(*by, "number")
        .agg(F.sum("events").alias("events"))
    )
    return series.select(*by, time_grain.label(col("number")).alias("bucket"), "events")


def build_volume_series(
    events: DataFrame, grain: str | timedelta = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Count events per bucket from each series' first event to its last, filling empty buckets with 0."""
    return gap_free(count_events_by_bucket(events, grain, by), grain, by)


def add_rolling_bands(
    series: DataFrame,
    grain: str | timedelta = "day",
    by: Sequence[str] = (),
    size: int = ROLLING_WINDOW_BUCKETS,
    sigmas: float = BAND_SIGMAS,
    include_current: bool = True,
) -> DataFrame:
    """Compare each bucket of a gap-free series with a rolling window of the last ``size`` buckets.

    Adds ``rolling_mean``, the sample ``rolling_std``, ``lower_bound``, ``upper_bound`` and the signed
    ``deviation``, all null until the window is full. ``is_anomaly`` flags counts strictly outside the bounds.

    A count is at most (size - 1) / sqrt(size) standard deviations from the mean of a window that includes it, or
    2.27 for 7 buckets. The defaults therefore flag nothing; pass ``include_current=False`` to detect spikes.
    """
    if size < 2:
        raise ValueError(f"A band needs at least 2 buckets, not {size}")
    time_grain = resolve_grain(grain)
    min_lag = 0 if include_current else 1
    # Explode each count into the later buckets whose window includes it, so no task has to sort an entire series.
    contributions = series.select(
        *by,
        time_grain.number(col("bucket")).alias("number"),
        col("events").cast("decimal(15)").alias("n"),
        explode(sequence(lit(0), lit(min_lag + size - 1))).alias("age"),
    )
    window_filter = f"FILTER (WHERE age >= {min_lag})"
    window_sums = contributions.groupBy(*by, expr("number + age AS number")).agg(
        expr("bigint(max(n) FILTER (WHERE age = 0)) AS events"),
        expr(
            f"IF(count(*) {window_filter} = {size}, sum(n) {window_filter}, NULL) AS total"
        ),
        expr(f"sum(n * n) {window_filter} AS squares"),
    )
    # The squared z-score is a ratio of integers. Exact arithmetic keeps equal z-scores equal and prevents a
    # count exactly on the threshold from being flagged as an anomaly.
    scaled_residual = f"({size} * events - total)"
    scaled_variance = f"({size} * squares - total * total)"
    numerator = f"({scaled_residual} * {scaled_residual} * {size - 1})"
    denominator = f"({scaled_variance} * {size})"
    squared_threshold = Fraction(sigmas).limit_denominator(1000) ** 2
    exceeds_threshold = f"{numerator} * {squared_threshold.denominator} > {denominator} * {squared_threshold.numerator}"
    z_score = f"sign({scaled_residual}) * sqrt(try_divide(double({numerator}), double({denominator})))"
    mean = expr(f"double(total) / {size}")
    std = expr(f"sqrt(double({scaled_variance}) / {size * (size - 1)})")
    return window_sums.filter("events IS NOT NULL").select(
        *by,
        time_grain.label(col("number")).alias("bucket"),
        "events",
        mean.alias("rolling_mean"),
        std.alias("rolling_std"),
        (mean - std * sigmas).alias("lower_bound"),
        (mean + std * sigmas).alias("upper_bound"),
        expr(f"coalesce({exceeds_threshold}, false)").alias("is_anomaly"),
        expr(z_score).alias("deviation"),
    )


def find_volume_anomalies(
    series: DataFrame, grain: str | timedelta = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Return the buckets whose count falls outside the rolling band of the preceding buckets."""
    bands = add_rolling_bands(series, grain, by, include_current=False)
    return bands.filter("is_anomaly").drop("lower_bound", "upper_bound", "is_anomaly")
