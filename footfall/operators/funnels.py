"""Conversion funnels.

A user reaches step n if they have events for all steps 1..n, in any order. The steps completed by a user (or
session) are stored in the bitmask ``steps_done``, which is partially aggregated before the shuffle. Duplicate
events don't affect the result, so the input needs no deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    stddev_samp,
    when,
)

from footfall.frames import broadcast_if_small, union_by_name
from footfall.functions.numbers import percent, rounded_percent
from footfall.functions.timestamps import seconds_between, time_bucket_index
from footfall.operators.distribution import exact_quantile
from footfall.operators.measures import Measure, Measures, aggregate_measures
from footfall.workspace import materialize

PURCHASE_FUNNEL = ("view", "cart", "purchase")

# Minimum drop-off rates, in percent, for medium and high severity respectively.
CRITICAL_DROP_OFF = 20.0
SEVERE_DROP_OFF = 40.0

MIN_STEPS_FOR_CONVERSION = 3
MAX_STEPS = 63
SECONDS_PER_HOUR = 3600


def step_measures(steps: Sequence[str] = PURCHASE_FUNNEL) -> Measures:
    """Return the ``steps_done`` bitmask measure, where bit i is set if there is an event of type ``steps[i]``."""
    if not 1 <= len(steps) <= MAX_STEPS:
        raise ValueError(f"A funnel needs 1 to {MAX_STEPS} steps, not {len(steps)}")
    mask = sum(
        when(col("event_type") == step, 1 << i).otherwise(0).cast("bigint")
        for i, step in enumerate(steps)
    )
    return {"steps_done": Measure(mask, bit_or)}


def has_reached_step(step_number: int, column: str = "steps_done") -> Column:
    """Return whether the bitmask contains every step up to and including ``step_number``."""
    required_mask = (1 << step_number) - 1
    return expr(f"({column} & {required_mask}) = {required_mask}")


def step_counts(unit: str, steps: Sequence[str] = PURCHASE_FUNNEL) -> list[Column]:
    """Return aggregates, named ``<step>_<unit>``, that count the rows reaching each step."""
    return [
        count_if(has_reached_step(number)).alias(f"{step}_{unit}")
        for number, step in enumerate(steps, start=1)
    ]


def funnel(events: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL) -> DataFrame:
    """Return one row per step: ``step``, ``step_number``, ``users``, ``conversion_rate`` and ``drop_off_rate``."""
    step_events = events.filter(col("event_type").isin(*steps))
    return funnel_from_totals(
        aggregate_measures(step_events, ["user_id"], step_measures(steps)), steps
    )


def funnel_by_segment(
    events: DataFrame, column: str, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Compute a funnel for each value (``segment``) of an event column. The null segment always has zero users."""
    segment = col(column)
    in_funnel = segment.isNotNull() & col("event_type").isin(*steps)
    # Non-funnel events only keep their segment in the output, so they collapse into one row per segment.
    segment_events = events.select(
        segment.alias("segment"),
        when(in_funnel, col("user_id")).alias("user_id"),
        when(in_funnel, col("event_type")).alias("event_type"),
    )
    return funnel_from_totals(
        aggregate_measures(
            segment_events, ["segment", "user_id"], step_measures(steps)
        ),
        steps,
        ["segment"],
    )


def funnel_from_totals(
    users: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's funnel from rows aggregated with ``step_measures``."""
    counts = array(*step_counts("users", steps))
    return funnel_from_counts(users.groupBy(*by).agg(counts.alias("counts")), steps, by)


def funnel_from_counts(
    groups: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's funnel from its ``counts`` array of users per step."""
    rows = explode_steps(groups, steps).selectExpr(
        "*", "counts[position] AS users", "get(counts, position - 1) AS previous"
    )
    return _add_conversion_rates(rows, by)


def explode_steps(df: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``step``, with a 0-based ``position`` and a 1-based ``step_number``."""
    exploded = df.select("*", posexplode(lit(list(steps))).alias("position", "step"))
    return exploded.withColumn("step_number", col("position") + 1)


def compute_funnels(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute a funnel for every row of ``specs`` (``funnel_name``, ``step_types``) in one pass over the events.

    Users with the same set of step types are aggregated before the join with the specs, so the cost of
    processing the event log doesn't grow with the number of funnels.
    """
    steps = specs.select(
        "*", posexplode("step_types").alias("position", "step")
    ).selectExpr(
        "funnel_name",
        "step",
        "position + 1 AS step_number",
        "slice(step_types, 1, position + 1) AS needed",
    )
    # Deduplicate each user's event types before the join, in case there are too many step types to broadcast.
    step_types = broadcast_if_small(materialize(steps.select("step").distinct()))
    user_steps = (
        events.select("user_id", col("event_type").alias("step"))
        .distinct()
        .join(step_types, "step", "left_semi")
    )
    step_set_counts = (
        user_steps.groupBy("user_id")
        .agg(sort_array(collect_list("step")).alias("done"))
        .groupBy("done")
        .agg(count("*").alias("users"))
    )
    matched_steps = step_set_counts.withColumn("step", explode("done")).join(
        steps, "step"
    )
    counts = (
        union_by_name(
            [matched_steps.filter("size(array_except(needed, done)) = 0"), steps]
        )
        .groupBy("funnel_name", "step", "step_number")
        .agg(expr("coalesce(sum(users), 0) AS users"))
    )
    previous = lag("users").over(
        Window.partitionBy("funnel_name").orderBy("step_number")
    )
    return _add_conversion_rates(
        counts.withColumn("previous", previous), ["funnel_name"]
    )


def add_severity(
    funnel_rows: DataFrame, threshold: float = CRITICAL_DROP_OFF
) -> DataFrame:
    """Add ``severity``: High or Medium for steps with a drop-off of at least ``threshold`` percent, else null."""
    rate = col("drop_off_rate")
    severity = when(rate >= SEVERE_DROP_OFF, "High").otherwise("Medium")
    return funnel_rows.withColumn("severity", when(rate >= threshold, severity))


def find_drop_offs(
    funnel_rows: DataFrame, threshold: float = CRITICAL_DROP_OFF
) -> DataFrame:
    """Return the steps with a drop-off of at least ``threshold`` percent, along with their ``severity``."""
    return (
        add_severity(funnel_rows, threshold)
        .filter("severity IS NOT NULL")
        .drop("users", "conversion_rate")
    )


def compute_overall_conversion(
    funnel_rows: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each funnel's first-to-last-step conversion rate in percent; 0 for funnels of one or two steps."""
    summary = funnel_rows.groupBy(*by).agg(
        F.max("step_number").alias("n_steps"),
        min_by("users", "step_number").alias("first_users"),
        max_by("users", "step_number").alias("last_users"),
    )
    rate = percent(col("last_users"), col("first_users"))
    return summary.withColumn(
        "conversion_rate",
        when(col("n_steps") >= MIN_STEPS_FOR_CONVERSION, rate).otherwise(0.0),
    )


def compute_ordered_funnel(
    events: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the users reaching each step in any order (``users_any_order``) and in sequence (``users_in_order``).

    A user advances to the next step's first event at or after the previously matched event. The event's hour is
    found first, from the user's latest timestamp per hour, and then its exact time within that hour. This limits
    skew: no grouping or join key holds all events of a high-volume user.
    """
    step_events = events.filter(col("event_type").isin(*steps)).withColumn(
        "hour", _hour(col("timestamp"))
    )
    first_step_time, *later_step_times = (
        when(col("event_type") == step, col("timestamp")) for step in steps
    )
    end_measures = {
        f"ends_{position}": Measure(time, F.max)
        for position, time in enumerate(later_step_times, start=1)
    }
    users = (
        aggregate_measures(
            step_events,
            ["user_id", "hour"],
            {
                **step_measures(steps),
                "since": Measure(first_step_time, F.min),
                **end_measures,
            },
        )
        .groupBy("user_id")
        .agg(
            bit_or("steps_done").alias("steps_done"),
            F.min("since").alias("since"),
            *[collect_list(name).alias(name) for name in end_measures],
        )
        .withColumn("depth", expr("int(since IS NOT NULL)"))
    )
    for position, name in enumerate(end_measures, start=1):
        next_end = expr(f"array_min(filter({name}, hour_end -> hour_end >= since))")
        updates = {
            "hour": _hour(next_end),
            "depth": col("depth") + next_end.isNotNull().cast("int"),
        }
        users = users.withColumns(updates).drop(name)
        if position < len(end_measures):
            users = _advance_to_next_event_in_hour(
                materialize(users),
                step_events.filter(col("event_type") == steps[position]),
            )

    counts = users.agg(
        array(*step_counts("users", steps)).alias("any_order"),
        array(
            *[count_if(col("depth") > position) for position in range(len(steps))]
        ).alias("in_order"),
    )
    return explode_steps(counts, steps).selectExpr(
        "step",
        "step_number",
        "any_order[position] AS users_any_order",
        "in_order[position] AS users_in_order",
    )


def compute_conversion_times(
    events: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Compute hours from each user's earliest first-step event to their latest last-step event; can be negative."""
    start = F.min(when(col("event_type") == steps[0], col("timestamp")))
    end = F.max(when(col("event_type") == steps[-1], col("timestamp")))
    return (
        events.filter(col("event_type").isin(steps[0], steps[-1]))
        .groupBy("user_id")
        .agg(
            (seconds_between(start, end) / SECONDS_PER_HOUR).alias(
                "time_to_conversion_hours"
            )
        )
        .filter("time_to_conversion_hours IS NOT NULL")
    )


def summarize_conversion_times(times: DataFrame) -> DataFrame:
    """Return the mean, exact median, min, max and sample stddev of conversion times; empty if there are none."""
    times = materialize(times)
    hours_col = "time_to_conversion_hours"
    summary = times.agg(
        avg(hours_col).alias("mean_hours"),
        lit(exact_quantile(times, hours_col, 0.5)).cast("double").alias("median_hours"),
        F.min(hours_col).alias("min_hours"),
        F.max(hours_col).alias("max_hours"),
        stddev_samp(hours_col).alias("std_hours"),
    )
    return summary.filter("mean_hours IS NOT NULL")


def _add_conversion_rates(df: DataFrame, by: Sequence[str]) -> DataFrame:
    is_first = col("step_number") == 1
    users = col("users")
    previous = col("previous")
    conversion = (
        when(is_first, 100.0)
        .when(previous == 0, 0.0)
        .otherwise(rounded_percent(users, previous))
    )
    drop_off = (
        when(is_first, 0.0)
        .when(previous == 0, 100.0)
        .otherwise(rounded_percent(previous - users, previous))
    )
    return df.select(
        *by,
        "step",
        "step_number",
        "users",
        conversion.alias("conversion_rate"),
        drop_off.alias("drop_off_rate"),
    )


def _hour(timestamp: Column) -> Column:
    return time_bucket_index(timestamp, SECONDS_PER_HOUR)


def _advance_to_next_event_in_hour(users: DataFrame, events: DataFrame) -> DataFrame:
    """Advance ``since`` to the user's next event within ``hour``, or set it to null if the user dropped off."""
    event_times = events.select("user_id", "hour", "timestamp").distinct()
    candidates = event_times.join(users, ["user_id", "hour"]).filter(
        "timestamp >= since"
    )
    earliest = candidates.groupBy("user_id").agg(F.min("timestamp").alias("since"))
    return users.drop("since").join(earliest, "user_id", "left")
