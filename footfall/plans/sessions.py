"""Sessionization and session analysis jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from footfall.frames import union_by_name
from footfall.functions.numbers import from_cents
from footfall.operators.cleaning import drop_invalid
from footfall.operators.measures import sum_cents_measure, count_measure
from footfall.operators.sessions import (
    compare_session_gaps,
    aggregate_sessions,
    sessionize,
)
from footfall.plans.inputs import load_clean_checkout_events, load_clean_shop_events
from footfall.sources.tables import read_distinct_app_events

GAP_SWEEP_THRESHOLDS = ((90, "seconds"), (15, "minutes"), (30, "minutes"), (2, "hours"))


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a session ID to each shop event."""
    events = sessionize(
        load_clean_shop_events(spark, data_dir, "event_type", "product_id")
    )
    return events.select(
        "user_id",
        col("timestamp").alias("event_time"),
        "event_type",
        "product_id",
        "session_id",
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start time, end time, event count, purchase count and purchase value of each session."""
    is_purchase = col("event_type") == "purchase"
    measures = {
        "purchases": count_measure(is_purchase),
        "purchase_value": sum_cents_measure(when(is_purchase, col("price"))),
    }
    sessions = aggregate_sessions(
        load_clean_shop_events(spark, data_dir, "event_type", "price"),
        measures=measures,
    )
    return sessions.withColumn("purchase_value", from_cents(col("purchase_value")))


def session_gap_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[tuple[int, str]] = GAP_SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compare session counts and lengths across inactivity gap thresholds."""
    return compare_session_gaps(load_clean_shop_events(spark, data_dir), thresholds)


def cross_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the union of shop, checkout and app events and count each session's events per source."""
    sources = {
        "shop": load_clean_shop_events(spark, data_dir),
        "checkout": load_clean_checkout_events(spark, data_dir),
        "app": drop_invalid(read_distinct_app_events(spark, data_dir)),
    }
    events = union_by_name(
        df.select("user_id", "timestamp", lit(name).alias("source"))
        for name, df in sources.items()
    )
    measures = {
        f"{name}_count": count_measure(col("source") == name) for name in sources
    }
    return aggregate_sessions(events, measures=measures).drop("session_id", "events")
