"""Streaming queries over events in the standard schema. Late events are never dropped, and executors are stateless."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from footfall.incremental.event_log import EventLog, View
from footfall.incremental.tables import BatchTable
from footfall.incremental.views import FunnelView
from footfall.operators.cleaning import drop_invalid
from footfall.operators.outliers import (
    OUTLIER_SIGMAS,
    filter_zscore_outliers,
    compute_moments,
)
from footfall.streaming.runner import start_foreach_batch


def start_event_stream(
    stream: DataFrame,
    event_log: EventLog,
    views: Sequence[View],
    state_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new valid events to ``event_log`` and update ``views`` incrementally.

    A view added later is first backfilled from the log. The log is compacted every few batches.
    """

    def refresh_views() -> None:
        for view in views:
            event_log.feed(view)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        event_log.append({batch_id: batch_df})
        refresh_views()
        event_log.tidy()

    refresh_views()
    return start_foreach_batch(drop_invalid(stream), process_batch, state_dir, interval)


def start_funnel_stream(
    stream: DataFrame, view: FunnelView, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update only a funnel view, avoiding the cost of storing and deduplicating events."""
    return start_foreach_batch(
        drop_invalid(stream).select("user_id", "event_type"),
        view.take,
        state_dir,
        interval,
    )


def price_alerts(
    stream: DataFrame,
    history_df: DataFrame,
    state_dir: str,
    sigmas: float = OUTLIER_SIGMAS,
) -> DataFrame:
    """Return streaming events whose price is a z-score outlier relative to ``history_df``.

    The mean and standard deviation are persisted to ``state_dir/baseline`` on the first run, so restarts use
    the same baseline.
    """
    baseline = BatchTable(stream.sparkSession, f"{state_dir}/baseline")
    baseline.write(0, compute_moments(history_df, "price"))
    mean, std = (
        lit(stat).cast("double")
        for stat in baseline.read().select("mean", "std").first()
    )
    return filter_zscore_outliers(stream, "price", mean, std, sigmas)
