"""Jobs that monitor event volume over time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.frames import union_by_name
from footfall.operators.volume import (
    count_events_by_bucket,
    gap_free,
    add_rolling_bands,
    find_volume_anomalies,
    build_volume_series,
)
from footfall.plans.inputs import load_clean_shop_events
from footfall.reporting import write_report
from footfall.workspace import materialize


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled event counts by hour, day, week and month."""
    return _analyse_by_grain(
        load_clean_shop_events(spark, data_dir),
        ["hour", "day", "week", "month"],
        gap_free,
    )


def daily_volume_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily event counts with rolling bands over seven days, including the current day.

    Anomalous days are written to ``time_series_anomalies``.
    """
    daily_volume = materialize(
        _rename_bucket_to_day(
            add_rolling_bands(
                build_volume_series(load_clean_shop_events(spark, data_dir))
            )
        )
    )
    write_report(
        daily_volume.filter("is_anomaly").orderBy("day"),
        "time_series_anomalies",
        output_dir,
    )
    return daily_volume.drop("deviation")


def trailing_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and outages by comparing each daily and hourly count with the preceding seven buckets."""
    events = load_clean_shop_events(spark, data_dir)
    return _analyse_by_grain(
        events,
        ["day", "hour"],
        lambda hourly_counts, grain: find_volume_anomalies(
            gap_free(hourly_counts, grain), grain
        ),
    )


def brand_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each brand's daily event count relative to its preceding seven days."""
    events = load_clean_shop_events(spark, data_dir, "brand").filter(
        "brand IS NOT NULL"
    )
    return _rename_bucket_to_day(
        find_volume_anomalies(build_volume_series(events, by=["brand"]), by=["brand"])
    )


def _analyse_by_grain(
    events: DataFrame,
    grains: Sequence[str],
    analyse: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Materialize hourly counts once, apply ``analyse`` to them at each grain, and union the results."""
    hourly_counts = materialize(count_events_by_bucket(events, "hour"))
    return union_by_name(
        analyse(hourly_counts, grain).select(lit(grain).alias("grain"), "*")
        for grain in grains
    )


def _rename_bucket_to_day(series: DataFrame) -> DataFrame:
    return series.withColumn("bucket", col("bucket").cast("date")).withColumnRenamed(
        "bucket", "day"
    )
