"""Time series grains. Buckets have consecutive indices, so gaps and lags can be computed arithmetically."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_sub, expr, floor

from footfall.functions.timestamps import (
    CALENDAR_START,
    calendar_months_between,
    timestamp_literal,
    time_bucket_index,
)


@dataclass(frozen=True)
class FixedGrain:
    """Fixed-length buckets, labelled with their start time plus ``label_shift``."""

    length: timedelta
    label_shift: timedelta = timedelta(0)

    def number(self, timestamp: Column) -> Column:
        return time_bucket_index(timestamp, int(self.length.total_seconds()))

    def label(self, bucket_index: Column) -> Column:
        interval = expr(f"INTERVAL '{int(self.length.total_seconds())}' SECOND")
        return (
            timestamp_literal(CALENDAR_START + self.label_shift)
            + interval * bucket_index
        )


@dataclass(frozen=True)
class MonthGrain:
    """Buckets of one or more calendar months, labelled with their last day."""

    months: int

    def number(self, timestamp: Column) -> Column:
        return floor(
            calendar_months_between(timestamp_literal(CALENDAR_START), timestamp)
            / self.months
        )

    def label(self, bucket_index: Column) -> Column:
        next_start = add_months(
            timestamp_literal(CALENDAR_START),
            ((bucket_index + 1) * self.months).cast("int"),
        )
        return date_sub(next_start, 1).cast("timestamp_ntz")


GRAINS = {
    "minute": FixedGrain(timedelta(minutes=1)),
    "hour": FixedGrain(timedelta(hours=1)),
    "day": FixedGrain(timedelta(days=1)),
    "week": FixedGrain(timedelta(weeks=1), label_shift=timedelta(days=6)),
    "month": MonthGrain(1),
    "quarter": MonthGrain(3),
    "year": MonthGrain(12),
}


def resolve_grain(grain: str | timedelta) -> FixedGrain | MonthGrain:
    """Resolve a name or duration to a grain. Weeks run Monday to Sunday and are labelled with the Sunday."""
    if grain in GRAINS:
        return GRAINS[grain]
    if isinstance(grain, timedelta) and grain > timedelta(0) and not grain.microseconds:
        return FixedGrain(grain)
    raise ValueError(
        f"Grain must be one of {', '.join(GRAINS)} or a whole number of seconds, not {grain!r}"
    )
