"""Aggregates that can be computed as partial results and merged.

One definition works for batch jobs, jobs that split high-volume users into time buckets, and incrementally
updated tables. Analyses that group by the same key can combine their measures and share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from footfall.functions.numbers import to_cents


class Measure(NamedTuple):
    """A per-event value and an aggregate (such as ``F.sum`` or ``F.max``) that can also merge its partial results."""

    value: Column
    combine: Callable[[Column | str], Column]


Measures = Mapping[str, Measure]


def count_measure(condition: Column | None = None) -> Measure:
    """Return a measure that counts all events, or only those matching ``condition``."""
    return Measure(
        lit(1) if condition is None else when(condition, 1).otherwise(0), F.sum
    )


def sum_cents_measure(amount: Column) -> Measure:
    """Return a measure that sums the finite amounts, in cents."""
    return Measure(to_cents(amount), F.sum)


def first_time() -> Measure:
    return Measure(col("timestamp"), F.min)


def last_time() -> Measure:
    return Measure(col("timestamp"), F.max)


def aggregate_measures(
    events: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Aggregate events into one row per key, with a column per measure."""
    return events.groupBy(*keys).agg(
        *[
            measure.combine(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )


def merge_aggregates(
    partials: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Merge partial results of ``aggregate_measures`` by key."""
    return partials.groupBy(*keys).agg(
        *[measure.combine(name).alias(name) for name, measure in measures.items()]
    )
