"""Data preparation jobs: column name normalization, timestamp parsing, cleaning and calendar features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.frames import union_by_name
from footfall.operators.cleaning import (
    add_calendar_columns,
    clean,
    reconcile_row_counts,
    drop_duplicates,
    find_removed_rows,
)
from footfall.operators.profiling import load_stats_columns, profile_event_log
from footfall.plans.inputs import load_clean_shop_events
from footfall.reporting import log_summary
from footfall.session import run_concurrently
from footfall.sources.csv_fields import CsvOptions
from footfall.sources.csv_files import load_csv, write_csv
from footfall.sources.files import Store, escape_glob
from footfall.sources.schema import (
    normalize_events,
    parse_event_time,
    restore_export_column_names,
)
from footfall.sources.tables import (
    APP_ALIASES,
    checkout_events,
    read_table,
    shop_events,
)
from footfall.workspace import new_scratch_path

AUDITED_TABLES = ("shop_events", "checkout_events")


def csv_round_trip(
    spark: SparkSession, data_dir: str, path: str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Export the shop events as CSV to ``path`` and read them back."""
    path = path or new_scratch_path(spark, "export")
    write_csv(read_table(spark, data_dir, "shop_events"), path, encoding)
    return restore_export_column_names(load_csv(spark, path, CsvOptions(encoding)))


def standard_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the app events to the standard column names and convert epoch nanoseconds to timestamps."""
    return normalize_events(read_table(spark, data_dir, "app_events"), APP_ALIASES)


def parsed_client_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``client_time`` strings in mixed formats and time zones into UTC timestamps."""
    client_times = read_table(spark, data_dir, "app_events").select(
        "uid", "client_time"
    )
    parsed = parse_event_time(client_times.withColumn("timestamp", col("client_time")))
    log_summary("Client times", parsed.agg(*load_stats_columns()))
    return parsed


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shop events: rows, users and time range before cleaning; rows, users and sessions after."""
    return profile_event_log(shop_events(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the shop events without any other cleaning."""
    return drop_duplicates(read_table(spark, data_dir, "shop_events"))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the checkout events and drop rows with missing keys, invalid prices or invalid quantities."""
    return restore_export_column_names(clean(checkout_events(spark, data_dir)))


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows removed by each cleaning rule and write those rows to ``output_dir/removed_<table>``."""
    output_dir = output_dir or new_scratch_path(spark, "audit")

    def audit_table(table: str) -> DataFrame:
        events = normalize_events(read_table(spark, data_dir, table))
        removed = restore_export_column_names(find_removed_rows(events))
        path = f"{output_dir}/removed_{table}"
        Store(spark, path).check_replaceable(path)
        removed.write.mode("overwrite").parquet(path)
        row_counts = reconcile_row_counts(
            events, spark.read.schema(removed.schema).parquet(escape_glob(path))
        )
        return row_counts.select(lit(table).alias("source_table"), "*")

    return union_by_name(
        run_concurrently(
            spark, [partial(audit_table, table) for table in AUDITED_TABLES]
        )
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date, hour, day of week, ISO week and month for each shop event."""
    events = load_clean_shop_events(spark, data_dir, "event_type").select(
        "user_id", "event_type", "timestamp"
    )
    return restore_export_column_names(add_calendar_columns(events))
