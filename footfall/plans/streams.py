"""Streaming jobs that process all available shop events, then stop and return the stored result.

Rerun a job with the same ``store_dir`` to process newly arrived files or to resume an interrupted run.
See ``footfall.streaming`` to run the same streams continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.incremental.event_log import EventLog
from footfall.incremental.tables import BATCH_COLUMN
from footfall.incremental.views import (
    ClusterView,
    FraudView,
    FunnelView,
    SessionView,
    MaterializedView,
    VolumeView,
)
from footfall.operators.cleaning import add_calendar_columns, fingerprint_valid_events
from footfall.operators.cluster_model import ClusterModel
from footfall.plans.inputs import BASELINE_MODEL, load_clean_shop_events
from footfall.sources.schema import restore_export_column_names
from footfall.sources.tables import read_event_stream
from footfall.streaming.csv_ingest import CsvIngest
from footfall.streaming.events import (
    start_event_stream,
    start_funnel_stream,
    price_alerts,
)
from footfall.workspace import new_scratch_path


def ingest_exports(
    spark: SparkSession, exports_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV files from ``exports_dir`` and return the accepted and rejected record counts per file."""
    ingest = CsvIngest(spark, exports_dir, _get_stream_dir(spark, store_dir, "exports"))
    ingest.start().awaitTermination()
    return ingest.files.read().drop(BATCH_COLUMN)


def stream_clean_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the valid, deduplicated events from ``event_deliveries`` with calendar columns added."""
    stream = add_calendar_columns(
        read_event_stream(spark, data_dir, "event_deliveries")
    )
    event_log = _store(stream, _get_stream_dir(spark, store_dir, "clean_events"))
    return restore_export_column_names(event_log.read().drop(BATCH_COLUMN))


def stream_price_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return one alert per delivered event whose price is an outlier relative to historical prices.

    Only the alerts are stored and deduplicated.
    """
    stream_dir = _get_stream_dir(spark, store_dir, "price_alerts")
    history = load_clean_shop_events(spark, data_dir, "price")
    stream = price_alerts(
        read_event_stream(spark, data_dir, "event_deliveries"), history, stream_dir
    )
    alerts = restore_export_column_names(_store(stream, stream_dir).read())
    return alerts.select(
        "user_id",
        "event_time",
        "event_type",
        "product_id",
        "price",
        "anomaly_type",
        "deviation",
    )


def stream_funnel(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the purchase funnel over all events processed so far."""
    stream_dir = _get_stream_dir(spark, store_dir, "funnel")
    view = FunnelView(spark, stream_dir)
    start_funnel_stream(
        read_event_stream(spark, data_dir, "shop_events"), view, stream_dir
    ).awaitTermination()
    return view.read()


def stream_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all sessions seen so far, including open sessions."""
    stream_dir = _get_stream_dir(spark, store_dir, "sessions")
    sessions = _stream_into_view(
        spark, data_dir, stream_dir, SessionView(spark, stream_dir)
    )
    return sessions.select("user_id", "session_start", "session_end", "events")


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count events per hour and flag hours that are anomalous relative to the preceding seven."""
    stream_dir = _get_stream_dir(spark, store_dir, "hourly_volume")
    hourly_counts = _stream_into_view(
        spark, data_dir, stream_dir, VolumeView(spark, stream_dir)
    )
    return hourly_counts.selectExpr("bucket AS hour_start", "events", "is_anomaly")


def stream_fraud_flags(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the users who trigger a fraud rule, based on all events processed so far."""
    stream_dir = _get_stream_dir(spark, store_dir, "fraud_flags")
    return _stream_into_view(spark, data_dir, stream_dir, FraudView(spark, stream_dir))


def stream_cluster_assignment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: ClusterModel = BASELINE_MODEL,
) -> DataFrame:
    """Return each user's RFM metrics and the cluster assigned by ``model``, based on all events processed so far."""
    stream_dir = _get_stream_dir(spark, store_dir, "clusters")
    return _stream_into_view(
        spark, data_dir, stream_dir, ClusterView(spark, stream_dir, model)
    )


def _get_stream_dir(spark: SparkSession, store_dir: str | None, name: str) -> str:
    """Return the stream's directory. Batch IDs are per stream, so streams must not share tables or checkpoints."""
    return f"{store_dir or new_scratch_path(spark, 'store')}/{name}_stream"


def _store(stream: DataFrame, stream_dir: str, *views: MaterializedView) -> EventLog:
    event_log = EventLog(stream.sparkSession, f"{stream_dir}/events", stream.schema)
    start_event_stream(stream, event_log, views, stream_dir).awaitTermination()
    return event_log


def _stream_into_view(
    spark: SparkSession, data_dir: str, stream_dir: str, view: MaterializedView
) -> DataFrame:
    """Stream the shop events into ``view`` and return its contents.

    The event log is only used to deduplicate and update the view, so it stores compact, fingerprinted events.
    """
    _store(
        fingerprint_valid_events(
            read_event_stream(spark, data_dir, "shop_events"), ["event_type", "price"]
        ),
        stream_dir,
        view,
    )
    return view.read()
