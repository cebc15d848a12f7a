"""Readers for the shop's Parquet tables. Each is a file or directory named ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.files import Store, escape_glob
from footfall.sources.schema import normalize_events

SHOP_EVENT_SCHEMA = (
    "event_time timestamp_ntz, event_type string, product_id bigint, category_id bigint, category_code string, "
    "brand string, price double, user_id bigint, user_session string"
)

# Columns that CSV exports may contain, using the standard names.
EXPORT_SCHEMA = (
    "timestamp timestamp_ntz, event_type string, user_id bigint, session_id string, product_id bigint, "
    "category_id bigint, category_code string, brand string, price double, quantity bigint, campaign string"
)

APP_ALIASES = {"uid": "user_id", "event_name": "event_type", "ts_nanos": "timestamp"}
ORDER_ALIASES = {
    "o_custkey": "user_id",
    "o_orderstatus": "event_type",
    "o_orderdate": "timestamp",
    "o_totalprice": "price",
}

# By default a stream would skip a file that arrives with a modification time over a week old.
FILE_STREAM_OPTIONS = {"maxFilesPerTrigger": "10000", "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without transformations."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web shop's uncleaned event log with standard column names."""
    return normalize_events(read_table(spark, data_dir, "shop_events"))


def checkout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the basket service's event log, which includes ``quantity`` and ``revenue``."""
    return normalize_events(read_table(spark, data_dir, "checkout_events"))


def read_delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop events that arrived after the main log, each with its ``delivered_on`` date."""
    return normalize_events(read_table(spark, data_dir, "event_deliveries"))


def read_distinct_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mobile app's event log, deduplicating before nanosecond timestamps are truncated to microseconds."""
    return normalize_events(
        read_table(spark, data_dir, "app_events").distinct(), APP_ALIASES
    )


def read_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order history as one event per order."""
    return normalize_events(read_table(spark, data_dir, "orders"), ORDER_ALIASES)


def read_event_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a shop event table, partitioned or not, as a stream that processes each file once."""
    table_path = f"{data_dir}/{name}.parquet"
    # A streaming source path must be a directory or a glob, so pass a single-file table as a glob.
    path = (
        escape_glob(table_path)
        if Store(spark, table_path).is_folder(table_path)
        else f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    )
    reader = spark.readStream.schema(f"{SHOP_EVENT_SCHEMA}, delivered_on date").options(
        **FILE_STREAM_OPTIONS
    )
    return normalize_events(
        reader.parquet(path).select(StructType.fromDDL(SHOP_EVENT_SCHEMA).names)
    )
