"""Low-cost estimates for very large event logs, using mergeable sketches and bitmasks to pre-aggregate users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    year,
)

from footfall.frames import global_max
from footfall.functions.numbers import percent
from footfall.operators.cohorts import add_period_labels
from footfall.operators.funnels import PURCHASE_FUNNEL, explode_steps

# Log2 of the sketch size. The standard error is about 2 ** (-precision / 2), relative to the number of users sketched.
ACTIVE_USER_PRECISION = 14
FUNNEL_PRECISION = 15

MONTHS_PER_MASK = 64

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Number of input splits per partial merge, so that no single task has to merge all of a group's sketches.
SPLITS_PER_MERGE = 256


def estimate_active_users(
    events: DataFrame, precision: int = ACTIVE_USER_PRECISION
) -> DataFrame:
    """Estimate distinct ``users`` per day, per month and overall (``grain`` is day, month or all) using HyperLogLog."""
    daily_sketches = (
        _with_merge_group(events)
        .groupBy(col("timestamp").cast("date").alias("day"), "_merge_group")
        .agg(hll_sketch_agg("user_id", precision).alias("sketch"))
        .groupBy("day")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    period_sketches = daily_sketches.selectExpr(
        "*",
        "explode(map('day', day, 'month', trunc(day, 'month'), 'all', NULL)) AS (grain, start)",
    )
    estimates = period_sketches.groupBy("grain", "start").agg(
        coalesce("start", F.min("day")).alias("period_start"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
    )
    return estimates.drop("start")


def estimate_funnels(
    events: DataFrame,
    by: Sequence[str] = (),
    steps: Sequence[str] = PURCHASE_FUNNEL,
    precision: int = FUNNEL_PRECISION,
) -> DataFrame:
    """Estimate ``users`` per group and funnel step by intersecting theta sketches. Step counts are non-increasing."""
    step_columns = [f"step_{index}" for index in range(len(steps))]
    step_sketches = [
        theta_sketch_agg(when(col("event_type") == step, col("user_id")), precision)
        for step in steps
    ]
    merged_sketches = (
        _with_merge_group(events)
        .groupBy(*by, "_merge_group")
        .agg(*[sketch.alias(name) for sketch, name in zip(step_sketches, step_columns)])
        .groupBy(*by)
        .agg(*[theta_union_agg(name, precision).alias(name) for name in step_columns])
    )
    intersections = [col(step_columns[0])]
    for name in step_columns[1:]:
        intersections.append(theta_intersection(intersections[-1], name))
    counts = merged_sketches.select(
        *by, array(*map(theta_sketch_estimate, intersections)).alias("counts")
    )
    users_sql = "array_min(slice(counts, 1, step_number)) AS users"
    return explode_steps(counts, steps).select(
        *by, "step", "step_number", expr(users_sql)
    )


def estimate_retention(events: DataFrame) -> DataFrame:
    """Compute retention cells for every cohort and month through the end of the log, in one scan of users and timestamps.

    Sketches cannot measure, or even rule out, a tiny cohort within a very large user base. Each user is instead reduced
    to a bitmask of active months, which is just as cheap to merge and gives exact results at any scale.
    """
    month_index = year("timestamp") * 12 + month("timestamp") - 1
    month_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), month_index % MONTHS_PER_MASK
    )
    masks = events.groupBy(
        "user_id", (month_index - month_index % MONTHS_PER_MASK).alias("base")
    ).agg(bit_or(month_bit).alias("mask"), F.min(month_index).alias("first"))
    active_months = expr(
        f"filter(sequence(base, base + {MONTHS_PER_MASK - 1}), month -> getbit(mask, month - base) = 1)"
    )
    activity = (
        masks.withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
        .groupBy("first", "base", "mask")
        .count()
        .withColumn("month", explode(active_months))
        .groupBy("first", "month")
        .agg(F.sum("count").alias("users"))
    )
    cohorts = activity.groupBy("first").agg(
        F.max("users").alias("cohort_size"),
        F.max("month").alias("last"),
        expr("map_from_entries(collect_list(struct(month, users))) AS active"),
    )
    cells = cohorts.withColumn("last", greatest("last", global_max(cohorts, "last")))
    cells = cells.withColumn("month", explode(sequence("first", "last")))
    user_count = expr("coalesce(try_element_at(active, month), 0)")
    dates = [
        expr(f"make_date({name} div 12, {name} % 12 + 1, 1)")
        for name in ("first", "month")
    ]
    rates = cells.select(
        *dates, user_count, "cohort_size", percent(user_count, col("cohort_size"))
    )
    return add_period_labels(
        rates.toDF("cohort_month", "month", "users", "cohort_size", "retention_rate")
    )


def estimate_percentiles(
    df: DataFrame,
    metrics: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Estimate the value (``edge``) at each ``percentile`` of each ``metric`` in one pass. Empty input yields no rows."""
    probabilities = [percentile / 100 for percentile in percentiles]
    edges = df.agg(
        *[
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                name
            )
            for name in metrics
        ]
    )
    return (
        edges.unpivot([], list(metrics), "metric", "edges")
        .select("metric", posexplode("edges").alias("position", "edge"))
        .select(
            "metric",
            get(lit(list(percentiles)), "position").alias("percentile"),
            "edge",
        )
    )


def _with_merge_group(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "_merge_group", floor(spark_partition_id() / SPLITS_PER_MERGE)
    )
