"""Jobs that incrementally update stored tables from weekly deliveries.

Rerun a job with the same ``store_dir`` to ingest new or late deliveries and rows added to existing ones, or to resume
an interrupted run. Jobs can run sequentially against the same ``store_dir``, in which case they share its event log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from footfall.frames import create_literal_df
from footfall.functions.timestamps import format_month
from footfall.incremental.delivery_log import DeliveryLog
from footfall.incremental.monthly_table import MONTH_COLUMN, TARGET_FILE_BYTES
from footfall.incremental.tables import BATCH_COLUMN
from footfall.incremental.views import (
    RetentionView,
    SessionView,
    MaterializedView,
    UserRfmView,
)
from footfall.sources.schema import restore_export_column_names
from footfall.sources.tables import read_delivered_events, shop_events
from footfall.workspace import new_scratch_path


def merge_deliveries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge all deliveries into the stored log and return the cleaned events with their first delivery date."""
    delivery_log = _ingest_deliveries(spark, data_dir, store_dir)
    delivery_log.events.tidy()
    return restore_export_column_names(delivery_log.read())


def compact_event_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the event log's small files and return monthly event statistics with file counts before and after."""
    table = _ingest_deliveries(spark, data_dir, store_dir).events.table
    files_before = table.files_by_month()
    table.compact(target_file_bytes)
    count_rows = [
        (month, len(files_before[month]), len(sizes))
        for month, sizes in table.files_by_month().items()
    ]
    by_month = table.read().groupBy(MONTH_COLUMN)
    stats = by_month.agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        count_distinct(BATCH_COLUMN).alias("batches"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sum("price").alias("total_price"),
    )
    file_counts = create_literal_df(
        spark,
        count_rows,
        f"{MONTH_COLUMN} date, files_before bigint, files_after bigint",
    )
    return (
        stats.join(file_counts, MONTH_COLUMN)
        .select(format_month(MONTH_COLUMN).alias("month"), "*")
        .drop(MONTH_COLUMN)
    )


def upsert_user_rfm(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert per-user RFM metrics from all deliveries, marking each user as new, updated or unchanged."""
    return _refresh_view(
        _ingest_deliveries(spark, data_dir, store_dir), spark, UserRfmView
    )


def resessionize_late_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh stored sessions from all deliveries and return each with the number of historical sessions it spans."""
    return _refresh_view(
        _ingest_deliveries(spark, data_dir, store_dir), spark, SessionView
    )


def retention_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh stored retention from all deliveries and return it alongside user counts from historical events only."""
    return _refresh_view(
        _ingest_deliveries(spark, data_dir, store_dir), spark, RetentionView
    )


def _ingest_deliveries(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DeliveryLog:
    delivery_log = DeliveryLog(
        shop_events(spark, data_dir), store_dir or new_scratch_path(spark, "store")
    )
    delivery_log.merge(read_delivered_events(spark, data_dir))
    return delivery_log


def _refresh_view(
    delivery_log: DeliveryLog, spark: SparkSession, view_type: type[MaterializedView]
) -> DataFrame:
    view = view_type(spark, delivery_log.folder)
    delivery_log.events.feed(view)
    delivery_log.events.tidy()
    return view.read()
