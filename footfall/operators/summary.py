"""Dashboard summaries: KPIs, text insights, and the top users and events to review."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    format_string,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from footfall.frames import global_max, union_by_name
from footfall.functions.numbers import round_half_even
from footfall.functions.timestamps import whole_days_between
from footfall.operators.activity import EVENTS_PER_SESSION
from footfall.operators.cohorts import next_month_retention
from footfall.operators.fraud import (
    DEFAULT_THRESHOLDS,
    FraudThresholds,
    add_indicators,
    fraud_measures,
    price_moments,
)
from footfall.operators.funnels import (
    PURCHASE_FUNNEL,
    find_drop_offs,
    compute_overall_conversion,
    has_reached_step,
    step_measures,
)
from footfall.operators.measures import count_measure, first_time
from footfall.operators.rfm import build_rfm_measures, count_users_by_segment
from footfall.operators.sessions import DEFAULT_GAP, aggregate_user_sessions


def build_user_profiles(
    events: DataFrame,
    steps: Sequence[str] = PURCHASE_FUNNEL,
    gap: timedelta = DEFAULT_GAP,
    thresholds: FraudThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute per-user activity, active months, fraud indicators, and funnel and RFM measures in one scan."""
    measures = {
        **step_measures(steps),
        **build_rfm_measures(events.columns),
        **fraud_measures(events.columns),
    }
    measures |= {
        "first_seen": first_time(),
        "purchases": count_measure(col("event_type") == "purchase"),
    }
    users = aggregate_user_sessions(events, gap, measures).selectExpr(
        "*", EVENTS_PER_SESSION
    )
    return add_indicators(users, price_moments(events), thresholds)


def build_user_overview(
    profiles: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Return each user's time span, counts, last ``funnel_step`` and ``recency`` in days from ``build_user_profiles``."""
    return profiles.select(
        "user_id",
        "first_seen",
        "last_seen",
        "total_events",
        "total_sessions",
        "purchases",
        sum(
            has_reached_step(step_number).cast("int")
            for step_number in range(1, len(steps) + 1)
        ).alias("funnel_step"),
        whole_days_between(col("last_seen"), global_max(profiles, "last_seen")).alias(
            "recency"
        ),
    )


def merge_flagged_users(
    rule_flagged: DataFrame, forest_outliers: DataFrame
) -> DataFrame:
    """Return one row per user flagged by the fraud rules (``by_rules``) or the isolation forest (``by_forest``)."""
    flagged_dfs = [
        rule_flagged.selectExpr("user_id", "true AS ruled"),
        forest_outliers.selectExpr("user_id", "false AS ruled"),
    ]
    return (
        union_by_name(flagged_dfs)
        .groupBy("user_id")
        .agg(expr("any(ruled) AS by_rules"), expr("any(NOT ruled) AS by_forest"))
    )


def compute_kpis(
    features: DataFrame,
    funnel: DataFrame,
    retention_cells: DataFrame,
    flagged_users: DataFrame,
) -> DataFrame:
    """Compute one row of KPIs from ``build_user_features``, a funnel, retention cells and ``merge_flagged_users``.

    ``avg_session_length`` is measured in events. ``retention_30d`` is the mean retention rate across cohorts in
    their next calendar month.
    """
    return features.agg(
        count("*").alias("total_users"),
        expr("coalesce(sum(total_events), 0) AS total_events"),
        expr(
            "try_divide(sum(total_events), sum(total_sessions)) AS avg_session_length"
        ),
    ).select(
        "total_users",
        "total_events",
        compute_overall_conversion(funnel)
        .select("conversion_rate")
        .scalar()
        .alias("conversion_rate"),
        "avg_session_length",
        next_month_retention(retention_cells)
        .agg(avg("retention_month_1"))
        .scalar()
        .alias("retention_30d"),
        flagged_users.agg(count("*")).scalar().alias("anomalies_detected"),
    )


def build_insights(
    funnel: DataFrame,
    user_segments: DataFrame,
    retention_cells: DataFrame,
    flagged_users: DataFrame,
) -> DataFrame:
    """Build four insight rows, each with a ``topic``, ``subject``, ``value`` and one-sentence ``finding``."""
    drop_off = find_drop_offs(funnel).selectExpr(
        "min_by(step, step_number) AS subject",
        "min_by(drop_off_rate, step_number) AS value",
    )
    largest_segment = (
        count_users_by_segment(user_segments)
        .limit(1)
        .selectExpr("max(segment) AS subject", "max(users) AS value")
    )
    retention = next_month_retention(retention_cells).selectExpr(
        "'month 1' AS subject", "avg(retention_month_1) AS value"
    )
    anomaly_count = flagged_users.selectExpr("'users' AS subject", "count(*) AS value")
    topics = [
        (
            "drop_off",
            drop_off,
            "The first critical drop-off is at %1$s (%2$.1f%%)",
            "No step has a critical drop-off",
        ),
        (
            "largest_segment",
            largest_segment,
            "The largest segment is %1$s (%2$.0f users)",
            "No users were segmented",
        ),
        (
            "retention",
            retention,
            "Mean retention after one month is %2$.1f%%",
            "There is no retention data",
        ),
        ("anomalies", anomaly_count, "%2$.0f users show possible anomalies", None),
    ]
    value = col("value").cast("double")
    return union_by_name(
        metric_df.select(
            lit(position).alias("position"),
            lit(topic).alias("topic"),
            "subject",
            value.alias("value"),
            when(value.isNull(), fallback_message)
            .otherwise(format_string(template, "subject", round_half_even(value, 1)))
            .alias("finding"),
        )
        for position, (topic, metric_df, template, fallback_message) in enumerate(
            topics, start=1
        )
    )


def rank_top_n(
    df: DataFrame, score_column: str, tiebreakers: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the top ``n`` values of ``score_column`` with their ``position`` and the ``tiebreakers`` columns."""
    top_rows = (
        df.select(col(score_column).cast("double").alias("score"), *tiebreakers)
        .orderBy(desc("score"), *tiebreakers)
        .limit(n)
    )
    sorted_entries = sort_array(
        collect_list(struct((-col("score")).alias("_order"), *tiebreakers, "score"))
    )
    ranked = top_rows.agg(sorted_entries.alias("top")).select(
        posexplode("top").alias("index", "entry")
    )
    return ranked.selectExpr("index + 1 AS position", "entry.*").drop("_order")
