"""Profiling statistics for a newly loaded event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, expr

from footfall.frames import attach_group_stats
from footfall.operators.cleaning import clean
from footfall.operators.sessions import DEFAULT_GAP, aggregate_user_sessions


def load_stats_columns() -> list[Column]:
    """Return aggregates for the row count, time range, and number of missing or unparseable timestamps."""
    return [
        expr("count(*) AS raw_rows"),
        expr("min(timestamp) AS first_time"),
        expr("max(timestamp) AS last_time"),
        expr("count_if(timestamp IS NULL) AS missing_times"),
    ]


def profile_event_log(events: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Return one row with a raw log's row count, user count and time range, plus its counts after cleaning."""
    row_count, *time_stats = load_stats_columns()
    raw_stats = events.agg(
        row_count, count_distinct("user_id").alias("raw_users"), *time_stats
    )
    clean_stats = aggregate_user_sessions(clean(events, keep=()), gap).selectExpr(
        "coalesce(sum(total_events), 0) AS clean_rows",
        "count(*) AS clean_users",
        "coalesce(sum(total_sessions), 0) AS sessions",
    )
    return attach_group_stats(clean_stats, raw_stats).select(
        *raw_stats.columns, *clean_stats.columns
    )
