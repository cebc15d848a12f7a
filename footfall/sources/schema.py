"""The standard event schema and helpers for normalizing other event logs to it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, inline, lit, nanvl, struct
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from footfall.functions.columns import named
from footfall.functions.timestamps import from_epoch, from_instant, parse_timestamp

REQUIRED_COLUMNS = ("user_id", "event_type", "timestamp")
FLOAT_TYPES = ("float", "double")

# Maps shop export column names to the standard names.
COLUMN_ALIASES = {"event_time": "timestamp", "user_session": "session_id"}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str], available: Sequence[str]):
        super().__init__(
            f"{source} lacks the columns {list(missing)}; it has {list(available)}"
        )


def resolve_column_aliases(
    names: Sequence[str], aliases: Mapping[str, str] | None = None
) -> list[str]:
    """Map aliases to standard names, looking up each name in lowercase. ``aliases`` extends or overrides the defaults."""
    alias_map = {**COLUMN_ALIASES, **(aliases or {})}
    return [alias_map.get(name.lower(), name) for name in names]


def normalize_columns(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns to their standard names using ``resolve_column_aliases``."""
    # Aliasing unchanged columns too, as toDF does, can prevent scan reuse across branches of a query plan.
    name_pairs = zip(df.columns, resolve_column_aliases(df.columns, aliases))
    return df.select(
        [named(old) if old == new else named(old).alias(new) for old, new in name_pairs]
    )


def parse_event_time(
    df: DataFrame,
    column: str = "timestamp",
    epoch_unit: str = "ns",
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert a string, numeric, date or timezone-aware timestamp column to ``timestamp_ntz`` in UTC.

    Each value is parsed independently, and unparseable values become null. This is a no-op if the column is missing.
    """
    if column not in df.columns:
        return df
    match df.schema[column].dataType:
        case TimestampNTZType():
            return df
        case StringType():
            return df.withColumn(column, parse_timestamp(named(column), time_formats))
        case NumericType():
            return df.withColumn(column, from_epoch(named(column), epoch_unit))
        case TimestampType():
            return df.withColumn(column, from_instant(named(column)))
        case _:
            return df.withColumn(column, named(column).cast("timestamp_ntz"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = {name: dtype for name, dtype in df.dtypes if dtype in FLOAT_TYPES}
    return df.withColumns(
        {
            name: nanvl(named(name), lit(None).cast(dtype))
            for name, dtype in float_columns.items()
        }
    )


def find_missing_columns(
    available: Sequence[str], required: Sequence[str] = REQUIRED_COLUMNS
) -> list[str]:
    """Return the required columns missing from ``available``. Matching is case-sensitive."""
    return [name for name in required if name not in available]


def require_columns(
    df: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    source: str = "The event log",
) -> DataFrame:
    """Return ``df`` if it has all required columns; otherwise raise ``MissingColumnsError``."""
    if missing := find_missing_columns(df.columns, required):
        raise MissingColumnsError(source, missing, df.columns)
    return df


def build_schema_report(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report whether each required column is ``present`` and its ``null_rows`` count (all rows if it is missing)."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            lit(name in df.columns).alias("present"),
            (
                count_if(named(name).isNull()) if name in df.columns else count("*")
            ).alias("null_rows"),
        )
        for name in required
    ]
    return df.agg(array(*checks).alias("checks")).select(inline("checks"))


def normalize_events(
    df: DataFrame, aliases: Mapping[str, str] | None = None, epoch_unit: str = "ns"
) -> DataFrame:
    """Normalize an event log's column names and timestamp type, and validate that the required columns exist."""
    return parse_event_time(
        require_columns(normalize_columns(df, aliases)), epoch_unit=epoch_unit
    )


def ensure_price_column(events: DataFrame) -> DataFrame:
    """Add an all-null ``price`` column if it is missing."""
    return (
        events
        if "price" in events.columns
        else events.withColumn("price", lit(None).cast("double"))
    )


def restore_export_column_names(events: DataFrame) -> DataFrame:
    """Rename the standard columns back to their shop export names."""
    return events.withColumnsRenamed(
        {name: alias for alias, name in COLUMN_ALIASES.items()}
    )
