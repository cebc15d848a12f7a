"""Sessionization: split each user's events wherever inactivity exceeds the session gap.

A window over each user's events would put a shared account's entire history into one task. To avoid this skew,
time is bucketed into slots no longer than the gap. A user's events in one slot must belong to the same session,
so a regular aggregation reduces them to one *partial session*. Only partial sessions are sorted per user, and
regardless of event volume, a user has at most one per slot: 17,520 a year at the default gap.

Gaps under a minute produce too many slots for that. In that case the window is partitioned by user and hour,
and each hour gets a single carry row that aggregates the preceding hours.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_divide,
)

from footfall.frames import union_by_name
from footfall.functions.columns import named
from footfall.functions.timestamps import (
    SECONDS_PER_DAY,
    month_start,
    time_bucket_index,
)
from footfall.operators.measures import (
    Measures,
    count_measure,
    first_time,
    last_time,
    merge_aggregates,
    aggregate_measures,
)

DEFAULT_GAP = timedelta(minutes=30)
GAP_UNITS = ("seconds", "minutes", "hours")

SHORT_GAP = timedelta(minutes=1)
SECONDS_PER_HOUR = 3600


def parse_session_gap(threshold: float, unit: str = "minutes") -> timedelta:
    """Convert a threshold and unit to the maximum inactivity allowed within a session."""
    if unit not in GAP_UNITS:
        raise ValueError(
            f"A session gap is given in {', '.join(GAP_UNITS)}, not in {unit!r}"
        )
    if threshold < 0:
        raise ValueError(f"A session gap cannot be negative: {threshold}")
    return timedelta(**{unit: threshold})


def sessionize(
    events: DataFrame,
    gap: timedelta = DEFAULT_GAP,
    session_numbers: DataFrame | None = None,
) -> DataFrame:
    """Set each event's ``session_id`` to ``<user_id>_<n>``, with n counting the user's sessions from 1.

    To sessionize a subset of an event log, pass the output of ``compute_session_numbers`` for the full log.
    """
    session_numbers = (
        compute_session_numbers(events, gap)
        if session_numbers is None
        else session_numbers
    )
    numbered_events = events.withColumn("_slot", _slot(gap)).join(
        session_numbers, ["user_id", "_slot"], "left"
    )
    columns = dict.fromkeys([*events.columns, "session_id"])
    return numbered_events.withColumn("session_id", _session_id()).select(
        *map(named, columns)
    )


def compute_session_numbers(
    events: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Map each user's time slots to session numbers. Duplicate events do not affect the result."""
    return _number_sessions(build_partial_sessions(events, gap), gap).select(
        "user_id", "_slot", "_session"
    )


def aggregate_sessions(
    events: DataFrame, gap: timedelta = DEFAULT_GAP, measures: Measures | None = None
) -> DataFrame:
    """Return one row per session with its ID, user, start, end, ``events`` count and any additional ``measures``."""
    return merge_partial_sessions(
        build_partial_sessions(events, gap, measures), gap, measures
    )


def build_partial_sessions(
    events: DataFrame, gap: timedelta = DEFAULT_GAP, measures: Measures | None = None
) -> DataFrame:
    """Aggregate events by user and time slot. Each output row belongs to exactly one session."""
    valid_events = events.filter("user_id IS NOT NULL AND timestamp IS NOT NULL")
    return aggregate_measures(
        valid_events,
        ["user_id", _slot(gap).alias("_slot")],
        _with_session_measures(measures),
    )


def merge_partial_sessions(
    pieces: DataFrame, gap: timedelta = DEFAULT_GAP, measures: Measures | None = None
) -> DataFrame:
    """Merge partial sessions into sessions. Inputs may overlap, so stored sessions can be merged with late events."""
    measures = _with_session_measures(measures)
    sessions = merge_aggregates(
        _number_sessions(pieces, gap), ["user_id", "_session"], measures
    )
    return sessions.select(_session_id().alias("session_id"), "user_id", *measures)


def aggregate_user_sessions(
    events: DataFrame,
    gap: timedelta = DEFAULT_GAP,
    measures: Measures | None = None,
    session_column: str | None = None,
) -> DataFrame:
    """Return one row per user with ``total_events``, ``total_sessions`` and any additional ``measures``.

    If ``session_column`` is given, its existing session IDs are used. Otherwise sessions are derived from ``gap``
    and the result also includes the user's ``active_months``.
    """
    measures = {"total_events": count_measure(), **(measures or {})}
    if session_column:
        partials = aggregate_measures(events, ["user_id", session_column], measures)
        session_aggs = [count(session_column).alias("total_sessions")]
    else:
        partials = _flag_session_starts(
            build_partial_sessions(events, gap, measures), gap
        )
        months = [
            collect_set(month_start(column))
            for column in ("session_start", "session_end")
        ]
        session_aggs = [
            F.sum("_opens").alias("total_sessions"),
            array_union(*months).alias("active_months"),
        ]
    return partials.groupBy("user_id").agg(
        *[measure.combine(name).alias(name) for name, measure in measures.items()],
        *session_aggs,
    )


def compare_session_gaps(
    events: DataFrame, thresholds: Sequence[tuple[int, str]]
) -> DataFrame:
    """Compute session counts and mean length for each ``(threshold, unit)`` in one pass over the events."""
    gaps = [parse_session_gap(*threshold) for threshold in thresholds]
    partial_sessions = _add_inactivity_gaps(
        build_partial_sessions(events, min(gaps)), min(gaps)
    )

    def build_gap_stats(threshold: int, unit: str, gap: timedelta) -> Column:
        is_start = _is_session_boundary(col("pause_before"), gap)
        is_end = _is_session_boundary(col("pause_after"), gap)
        return struct(
            lit(threshold).alias("threshold"),
            lit(unit).alias("time_unit"),
            count_if(is_start).alias("sessions"),
            count_if(is_start & is_end & (col("events") == 1)).alias(
                "single_event_sessions"
            ),
            try_divide(F.sum("events"), count_if(is_start)).alias("avg_session_length"),
        )

    gap_stats = [
        build_gap_stats(*threshold, gap) for threshold, gap in zip(thresholds, gaps)
    ]
    return partial_sessions.agg(array(*gap_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def _with_session_measures(measures: Measures | None) -> Measures:
    return {
        "session_start": first_time(),
        "session_end": last_time(),
        "events": count_measure(),
        **(measures or {}),
    }


def _slot(gap: timedelta) -> Column:
    seconds = min(int(gap.total_seconds()), SECONDS_PER_DAY)
    return time_bucket_index(col("timestamp"), seconds) if seconds else col("timestamp")


def _is_session_boundary(inactivity: Column, gap: timedelta) -> Column:
    return inactivity.isNull() | (
        inactivity > expr(f"INTERVAL '{gap.total_seconds():.6f}' SECOND")
    )


def _flag_session_starts(pieces: DataFrame, gap: timedelta) -> DataFrame:
    rows, window = _build_running_total_window(pieces, gap, F.max, "session_end")
    inactivity = col("session_start") - F.max("session_end").over(_earlier(window))
    return _drop_carry_rows(
        rows.withColumn("_opens", _is_session_boundary(inactivity, gap).cast("int"))
    )


def _number_sessions(pieces: DataFrame, gap: timedelta) -> DataFrame:
    rows, window = _build_running_total_window(
        _flag_session_starts(pieces, gap), gap, F.sum, "_opens"
    )
    return _drop_carry_rows(rows.withColumn("_session", F.sum("_opens").over(window)))


def _add_inactivity_gaps(pieces: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``pause_before`` and ``pause_after`` to each partial session. The partial sessions must not overlap."""
    rows, window = _build_running_total_window(pieces, gap, F.max, "session_end")
    next_start = lead("session_start").over(window)
    if "_next_start" in rows.columns:
        next_start = coalesce(next_start, first("_next_start").over(window))
    inactivity_columns = {
        "pause_before": col("session_start") - lag("session_end").over(window),
        "pause_after": next_start - col("session_end"),
    }
    return _drop_carry_rows(rows.withColumns(inactivity_columns))


def _build_running_total_window(
    pieces: DataFrame, gap: timedelta, agg_func: Callable[[str], Column], column: str
) -> tuple[DataFrame, WindowSpec]:
    """Return rows and a window of bounded size for a running ``agg_func`` of ``column`` over each user's history.

    For short gaps, each hourly partition begins with a carry row whose ``session_start`` is null. It holds the
    aggregate of the preceding hours and, in ``_next_start``, the first start time after that hour.
    """
    if gap >= SHORT_GAP:
        return pieces, Window.partitionBy("user_id").orderBy("session_start")
    pieces = pieces.withColumn(
        "_hour", time_bucket_index(col("session_start"), SECONDS_PER_HOUR)
    )
    hourly_aggs = pieces.groupBy("user_id", "_hour").agg(
        agg_func(column).alias(column), F.min("session_start").alias("_first")
    )
    hour_window = Window.partitionBy("user_id").orderBy("_hour")
    carry_value = agg_func(column).over(_earlier(hour_window))
    next_start = lead("_first").over(hour_window)
    carry_rows = hourly_aggs.select(
        "user_id", "_hour", carry_value.alias(column), next_start.alias("_next_start")
    )
    return union_by_name([pieces, carry_rows]), Window.partitionBy(
        "user_id", "_hour"
    ).orderBy("session_start")


def _drop_carry_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("session_start IS NOT NULL").drop("_hour", "_next_start")


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _session_id() -> Column:
    return expr("concat(string(user_id), '_', string(_session))")
