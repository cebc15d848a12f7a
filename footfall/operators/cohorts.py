"""Monthly cohort and retention analysis.

Events are pre-aggregated to one row per user and month before any join or per-user sort. A table of retention
*cells* has one row per cohort and month offset, so its size depends only on the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
)

from footfall.frames import attach_group_stats, global_max
from footfall.functions.numbers import from_cents, rounded_percent
from footfall.functions.timestamps import (
    format_month,
    month_start,
    calendar_months_between,
    month_sequence,
)
from footfall.operators.measures import (
    Measures,
    sum_cents_measure,
    count_measure,
    first_time,
    aggregate_measures,
)
from footfall.operators.sessions import DEFAULT_GAP, aggregate_user_sessions


def first_event_cohorts(
    events: DataFrame, measures: Measures | None = None
) -> DataFrame:
    """Return each user's first event time (``cohort_date``), its month (``cohort_period``) and any extra ``measures``."""
    users = aggregate_measures(
        events, ["user_id"], {"cohort_date": first_time(), **(measures or {})}
    )
    return users.withColumn("cohort_period", format_month("cohort_date"))


def count_active_users(
    events: DataFrame, cohorts: DataFrame | None = None
) -> DataFrame:
    """Count distinct active ``users`` per ``cohort_month`` and ``month``.

    If given, ``cohorts`` must have one row per user with ``user_id`` and ``cohort_date``; unmatched users are excluded.
    Otherwise, a user's cohort is the month of their first event.
    """
    user_months = events.select(
        "user_id", month_start("timestamp").alias("month")
    ).distinct()
    if cohorts is None:
        user_months = user_months.withColumn("cohort_month", _first_month())
    else:
        user_months = user_months.join(_cohort_months(cohorts), "user_id")
    return user_months.groupBy("cohort_month", "month").agg(count("*").alias("users"))


def retention(events: DataFrame, cohorts: DataFrame | None = None) -> DataFrame:
    """Return ``users``, ``cohort_size`` (users in period 0) and ``retention_rate`` for each cell with activity."""
    return compute_retention_rates(count_active_users(events, cohorts))


def retention_from_users(users: DataFrame) -> DataFrame:
    """Compute ``retention`` for first-event cohorts from a per-user table with an ``active_months`` array."""
    user_months = users.select(
        array_min("active_months").alias("cohort_month"),
        explode("active_months").alias("month"),
    )
    return compute_retention_rates(
        user_months.groupBy("cohort_month", "month").agg(count("*").alias("users"))
    )


def compute_retention_rates(activity: DataFrame) -> DataFrame:
    """Convert the output of ``count_active_users`` to retention cells."""
    cohort_size = expr(
        "max(IF(period_number = 0, users, NULL)) OVER (PARTITION BY cohort_period)"
    )
    cells = add_period_labels(activity).withColumn("cohort_size", cohort_size)
    return cells.withColumn(
        "retention_rate", rounded_percent(col("users"), col("cohort_size"))
    )


def add_period_labels(activity: DataFrame) -> DataFrame:
    """Replace the ``cohort_month`` and ``month`` date columns with ``cohort_period`` and ``period_number``."""
    period = calendar_months_between("cohort_month", "month").alias("period_number")
    labelled = activity.select(
        format_month("cohort_month").alias("cohort_period"), period, "*"
    )
    return labelled.drop("cohort_month", "month")


def retention_matrix(
    cells: DataFrame, periods: Sequence[int] | None = None
) -> DataFrame:
    """Pivot to one row per cohort and a ``month_<n>`` column per period (default: all observed). Missing rates are 0."""
    if periods is None:
        periods = sorted(cells.agg(collect_set("period_number")).first()[0])
    rates = [_rate_at(lit(period)).alias(f"month_{period}") for period in periods]
    return _rates_by_cohort(cells).select("cohort_period", *rates)


def earliest_cohort_curves(cells: DataFrame, cohorts: int = 8) -> DataFrame:
    """Return the earliest cohorts' retention rates for every period observed in any cohort. Missing rates are 0."""
    rates = _rates_by_cohort(cells)
    periods = rates.agg(
        expr("array_distinct(flatten(collect_list(map_keys(rates)))) AS periods")
    )
    return (
        attach_group_stats(rates.orderBy("cohort_period").limit(cohorts), periods)
        .withColumn("period_number", explode("periods"))
        .select(
            "cohort_period",
            "period_number",
            _rate_at(col("period_number")).alias("retention_rate"),
        )
    )


def next_month_retention(cells: DataFrame) -> DataFrame:
    """Return each cohort's ``retention_month_1``, defaulting to 0 even if that month is past the end of the data."""
    return retention_matrix(cells, [1]).withColumnRenamed(
        "month_1", "retention_month_1"
    )


def best_and_worst_cohorts(cells: DataFrame) -> DataFrame:
    """Return the cohorts with the highest and lowest month-1 retention. Ties go to the earliest cohort."""
    extremes = next_month_retention(cells).selectExpr(
        "min_by(struct(*), struct(-retention_month_1, cohort_period)) AS best",
        "min_by(struct(*), struct(retention_month_1, cohort_period)) AS worst",
    )
    unpivoted = extremes.unpivot([], ["best", "worst"], "kind", "cohort")
    return unpivoted.filter("cohort IS NOT NULL").select("kind", "cohort.*")


def mean_retention(cells: DataFrame, max_periods: int = 6) -> DataFrame:
    """Return the unweighted mean retention rate across cohorts, including zeros.

    Covers the first ``max_periods`` periods, capped at the number of periods observed.
    """
    means = array(*[avg(_rate_at(lit(period))) for period in range(max_periods)])
    period_count = expr("size(array_distinct(flatten(collect_list(map_keys(rates)))))")
    summary = _rates_by_cohort(cells).agg(
        F.slice(means, 1, period_count).alias("means")
    )
    return summary.select(posexplode("means").alias("period_number", "avg_retention"))


def behavior_by_cohort(
    events: DataFrame,
    cohorts: DataFrame | None = None,
    gap: timedelta = DEFAULT_GAP,
    session_column: str | None = None,
) -> DataFrame:
    """Aggregate user and event counts, events per user and per session, and revenue (if present) by cohort.

    See ``count_active_users`` for ``cohorts``. Events are sessionized by inactivity ``gap`` unless ``session_column``
    provides session IDs.
    """
    has_session_id = col(session_column).isNotNull() if session_column else None
    measures = {
        "first_seen": first_time(),
        "session_events": count_measure(has_session_id),
    }
    aggregations = [
        count("*").alias("total_users"),
        F.sum("total_events").alias("total_events"),
        avg("total_events").alias("avg_events_per_user"),
        try_divide(F.sum("session_events"), F.sum("total_sessions")).alias(
            "avg_session_length"
        ),
    ]
    if "revenue" in events.columns:
        measures["cents"] = sum_cents_measure(col("revenue"))
        revenue = from_cents(F.sum("cents"))
        aggregations += [
            revenue.alias("total_revenue"),
            (revenue / count("*")).alias("avg_revenue_per_user"),
        ]

    users = aggregate_user_sessions(events, gap, measures, session_column)
    if cohorts is None:
        users = users.withColumn("cohort_month", month_start("first_seen"))
    else:
        users = users.join(_cohort_months(cohorts), "user_id")
    return users.groupBy(format_month("cohort_month").alias("cohort")).agg(
        *aggregations
    )


def revenue_curves(events: DataFrame) -> DataFrame:
    """Return each cohort's monthly revenue and cumulative revenue per user, through the last month in the log."""
    user_months = aggregate_measures(
        events,
        ["user_id", month_start("timestamp").alias("month")],
        {"cents": sum_cents_measure(col("revenue"))},
    )
    cells = (
        user_months.withColumn("cohort_month", _first_month())
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("users"), F.sum("cents").alias("cents"))
    )
    cohorts = cells.groupBy("cohort_month").agg(
        F.max("users").alias("cohort_size"),
        expr("map_from_entries(collect_list(struct(month, cents))) AS earned"),
    )
    months = cohorts.withColumn("last_month", global_max(cells, "month")).withColumn(
        "month", explode(month_sequence(col("cohort_month"), col("last_month")))
    )
    curves = add_period_labels(
        months.withColumn("revenue", from_cents(try_element_at("earned", "month")))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_period").orderBy("period_number")
    )
    return curves.drop("earned", "last_month").withColumn(
        "cumulative_revenue_per_user", cumulative_revenue / col("cohort_size")
    )


def _first_month() -> Column:
    return F.min("month").over(Window.partitionBy("user_id"))


def _cohort_months(cohorts: DataFrame) -> DataFrame:
    return cohorts.filter("cohort_date IS NOT NULL").select(
        "user_id", month_start("cohort_date").alias("cohort_month")
    )


def _rates_by_cohort(cells: DataFrame) -> DataFrame:
    rates = map_from_entries(collect_list(struct("period_number", "retention_rate")))
    return cells.groupBy("cohort_period").agg(rates.alias("rates"))


def _rate_at(period: Column) -> Column:
    return coalesce(try_element_at("rates", period), lit(0.0))
