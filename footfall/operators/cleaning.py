"""Event deduplication, validation and row count reconciliation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    inline,
    isnan,
    lit,
    month,
    posexplode,
    struct,
    weekday,
    weekofyear,
    when,
)

from footfall.frames import explode_range, bloom_prefilter
from footfall.functions.columns import fingerprint_columns, named, row_hash
from footfall.sources.schema import FLOAT_TYPES, REQUIRED_COLUMNS, nan_to_null

DUPLICATE_RULE = "duplicate"
COPY_COUNT_COLUMN = "_copies"


def validity_rules(events: DataFrame) -> dict[str, Column]:
    """Return the predicates a valid event must satisfy, keyed by violation name, in evaluation order.

    Price and quantity are validated only if those columns exist. Null values fail validation.
    """
    dtypes = dict(events.dtypes)
    key_checks = [col(name).isNotNull() for name in REQUIRED_COLUMNS]
    key_checks += [
        ~isnan(name) for name in REQUIRED_COLUMNS if dtypes.get(name) in FLOAT_TYPES
    ]
    rules = {"missing_key": reduce(and_, key_checks)}
    if "price" in dtypes:
        rules["bad_price"] = (col("price") >= 0) & (col("price") < math.inf)
    if "quantity" in dtypes:
        rules["bad_quantity"] = (col("quantity") > 0) & ~isnan("quantity")
    return rules


def is_valid(events: DataFrame) -> Column:
    """Return a predicate that is true for events that pass all ``validity_rules``."""
    return reduce(and_, validity_rules(events).values())


def drop_invalid(events: DataFrame) -> DataFrame:
    """Drop events that fail ``validity_rules``. The filter is pushed down to the scan and needs no shuffle.

    This is sufficient cleaning for analyses that are unaffected by duplicates, such as funnels and retention.
    """
    return events.filter(is_valid(events))


def drop_duplicates(events: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns. Duplicates are combined map-side before the shuffle."""
    return nan_to_null(events).distinct()


def drop_duplicates_by_hash(events: DataFrame) -> DataFrame:
    """Deduplicate a wide, stored table like ``drop_duplicates``, using three scans instead of a full shuffle.

    Only row hashes are shuffled to find candidate duplicates, which are then compared on all columns. All other rows
    keep their partition and order.
    """
    # Adding zero normalizes -0.0 to 0.0, matching ``distinct``.
    normalized_floats = {
        name: named(name) + lit(0).cast(dtype)
        for name, dtype in events.dtypes
        if dtype in FLOAT_TYPES
    }
    hashed = nan_to_null(events.withColumns(normalized_floats)).withColumn(
        "_row_hash", row_hash(events.columns)
    )
    duplicate_hashes = hashed.groupBy("_row_hash").count().filter("count > 1")
    unique_rows, candidates = (
        bloom_prefilter(hashed, duplicate_hashes, col("_row_hash"), matched).drop(
            "_row_hash"
        )
        for matched in (False, True)
    )
    return unique_rows.union(candidates.distinct())


def drop_duplicates_with_count(events: DataFrame) -> DataFrame:
    """Deduplicate like ``drop_duplicates`` and add each row's occurrence count as ``COPY_COUNT_COLUMN``."""
    return (
        nan_to_null(events)
        .groupBy(*map(named, events.columns))
        .agg(count("*").alias(COPY_COUNT_COLUMN))
    )


def clean(events: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Drop invalid and duplicate events.

    The deduplication shuffle dominates the cost of most analyses. Pass ``keep`` to return only those columns plus
    ``user_id`` and ``timestamp``; the remaining columns are then compared by fingerprint and never shuffled.
    """
    if keep is None:
        return drop_duplicates(drop_invalid(events))
    fingerprinted = fingerprint_valid_events(events, keep)
    return fingerprinted.distinct().select(
        [named(name) for name in fingerprinted.columns if name in events.columns]
    )


def fingerprint_valid_events(events: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return valid events, replacing all columns except ``user_id``, ``timestamp`` and ``keep`` with a fingerprint.

    Duplicate input rows remain duplicates. No shuffle is required, so this also works on streaming DataFrames.
    """
    other_columns = [
        name for name in events.columns if name not in ("user_id", "timestamp", *keep)
    ]
    return (
        nan_to_null(drop_invalid(events))
        .withColumns(fingerprint_columns(other_columns))
        .drop(*other_columns)
    )


def find_removed_rows(events: DataFrame) -> DataFrame:
    """Return each row that ``clean`` drops, with its first failed rule as ``rule_name``. Duplicates are checked first."""
    failed_rule = coalesce(
        *[
            when(~rule.eqNullSafe(True), name)
            for name, rule in validity_rules(events).items()
        ]
    )
    removal_reasons = array(
        struct(
            lit(DUPLICATE_RULE).alias("rule_name"),
            (col(COPY_COUNT_COLUMN) - 1).alias("_removed"),
        ),
        struct(
            failed_rule.alias("rule_name"),
            failed_rule.isNotNull().cast("bigint").alias("_removed"),
        ),
    )
    removal_counts = drop_duplicates_with_count(events).select(
        "*", inline(removal_reasons)
    )
    return explode_range(removal_counts, lit(1), col("_removed"), "_copy").drop(
        COPY_COUNT_COLUMN, "_removed", "_copy"
    )


def reconcile_row_counts(events: DataFrame, removed: DataFrame) -> DataFrame:
    """Return input, removed and output row counts per rule, given the result of ``find_removed_rows(events)``."""
    rules = [DUPLICATE_RULE, *validity_rules(events)]
    removal_counts = removed.agg(
        array(*[count_if(col("rule_name") == rule) for rule in rules]).alias("losses")
    )
    return (
        removal_counts.withColumn("size", events.agg(count("*")).scalar())
        .select("*", posexplode(lit(rules)).alias("position", "rule_name"))
        .selectExpr(
            "position + 1 AS rule_number",
            "rule_name",
            "aggregate(slice(losses, 1, position), size, (kept, lost) -> kept - lost) AS rows_in",
            "losses[position] AS rows_removed",
        )
        .withColumn("rows_out", expr("rows_in - rows_removed"))
    )


def add_calendar_columns(events: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add ``date``, ``hour``, ``day_of_week`` (Monday is 0), ISO ``week`` and ``month``."""
    date = col(column).cast("date")
    return events.withColumns(
        {
            "date": date,
            "hour": hour(column),
            "day_of_week": weekday(date),
            "week": weekofyear(date),
            "month": month(date),
        }
    )
