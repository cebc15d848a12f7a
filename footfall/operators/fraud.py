"""Rule-based flags for users who behave like bots or fraudsters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    greatest,
    lit,
    try_divide,
    when,
    xxhash64,
)

from footfall.frames import attach_group_stats
from footfall.operators.measures import (
    Measure,
    Measures,
    count_measure,
    merge_aggregates,
    aggregate_measures,
)
from footfall.operators.outliers import compute_moments
from footfall.sources.schema import ensure_price_column

NIGHT_END_HOUR = 6


@dataclass(frozen=True)
class FraudThresholds:
    """Thresholds that a value must strictly exceed to violate a rule. Counts cover the whole event log."""

    events: int = 100
    events_of_one_type: int = 20
    night_ratio: float = 0.8
    price_sigmas: float = 4.0


DEFAULT_THRESHOLDS = FraudThresholds()


def suspicious_users(
    events: DataFrame,
    thresholds: FraudThresholds = DEFAULT_THRESHOLDS,
    user_counts: DataFrame | None = None,
) -> DataFrame:
    """Return users who violate a rule, with their ``flags``, ``total_events`` and ``risk_score`` (flag count).

    If given, ``user_counts`` (``user_id``, ``total_events``) selects the users to check and supplies their counts.
    """
    users = aggregate_measures(events, ["user_id"], fraud_measures(events.columns))
    if user_counts is not None:
        users = user_counts.select("user_id", "total_events").join(
            users.drop("total_events"), "user_id", "left"
        )
    return flag_users(
        add_indicators(users, price_moments(events), thresholds), thresholds
    )


def compute_user_indicators(
    events: DataFrame, thresholds: FraudThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute every user's fraud indicators, including an exact count of distinct ``event_types``."""
    measures = fraud_measures(events.columns)
    by_type = aggregate_measures(
        events, ["user_id", "event_type"], measures
    ).withColumn("event_types", lit(1))
    users = merge_aggregates(
        by_type, ["user_id"], {**measures, "event_types": count_measure()}
    )
    indicators = add_indicators(users, price_moments(events), thresholds)
    return indicators.select(
        "user_id",
        "total_events",
        "event_types",
        "night_ratio",
        "max_price",
        "price_threshold",
    )


def fraud_measures(columns: Sequence[str]) -> Measures:
    """Return the measures used by the fraud rules. The hour comes from ``hour`` if present, else ``timestamp``."""
    hour = col("hour") if "hour" in columns else F.hour("timestamp")
    price = col("price") if "price" in columns else lit(None)
    # Equal min and max hashes mean a single event type. This avoids both the extra shuffle of a distinct count
    # and the sort that min/max on strings requires.
    type_hash = xxhash64("event_type")
    return {
        "total_events": count_measure(),
        "night_events": count_measure(hour < NIGHT_END_HOUR),
        "max_price": Measure(price.cast("double"), F.max),
        "lowest_type": Measure(type_hash, F.min),
        "highest_type": Measure(type_hash, F.max),
    }


def price_moments(events: DataFrame) -> DataFrame:
    """Compute the moments of all prices, used to derive the price threshold."""
    return compute_moments(ensure_price_column(events), "price")


def compute_price_threshold(thresholds: FraudThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the highest price that is not flagged, computed from a ``price_moments`` row."""
    return col("mean") + col("std") * thresholds.price_sigmas


def add_indicators(
    users: DataFrame,
    price_stats: DataFrame,
    thresholds: FraudThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add ``night_ratio`` and ``price_threshold`` to per-user ``fraud_measures``, given the ``price_moments``."""
    with_ratio = users.withColumn(
        "night_ratio", try_divide("night_events", "total_events")
    )
    return attach_group_stats(
        with_ratio,
        price_stats.select(
            compute_price_threshold(thresholds).alias("price_threshold")
        ),
    )


def flag_users(
    users: DataFrame, thresholds: FraudThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Apply the rules to the output of ``add_indicators`` and return flagged users, as in ``suspicious_users``."""
    rules = _build_rules(col("price_threshold"), thresholds)
    flags = concat_ws(
        ", ", *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    risk_score = sum(
        when(is_violated, 1).otherwise(0) for is_violated in rules.values()
    )
    scored = users.select(
        "user_id", flags.alias("flags"), "total_events", risk_score.alias("risk_score")
    )
    return scored.filter("risk_score > 0")


def violates_any_rule(
    price_threshold: float | None, thresholds: FraudThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return a predicate on ``fraud_measures`` that matches users who would be flagged at this price threshold."""
    return greatest(*_build_rules(lit(price_threshold), thresholds).values())


def order_by_risk(flagged: DataFrame) -> DataFrame:
    """Sort flagged users for review, highest risk score first."""
    return flagged.orderBy(desc("risk_score"), "user_id")


def _build_rules(
    price_threshold: Column, thresholds: FraudThresholds
) -> dict[str, Column]:
    total_events = col("total_events")
    return {
        "high_frequency": total_events > thresholds.events,
        "low_diversity": (col("lowest_type") == col("highest_type"))
        & (total_events > thresholds.events_of_one_type),
        "night_activity": try_divide("night_events", total_events)
        > thresholds.night_ratio,
        "high_value_transaction": col("max_price") > price_threshold,
    }
