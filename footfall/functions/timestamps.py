"""Expressions for event timestamps, which are represented as UTC ``timestamp_ntz`` values.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` use the session time zone, which shifts timestamps
around daylight-saving transitions. These expressions use timezone-naive values and intervals instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    concat,
    date_format,
    expr,
    floor,
    lit,
    make_dt_interval,
    month,
    sequence,
    substring,
    transform,
    trunc,
    try_multiply,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

# yyyy-MM-dd, a space or T, HH:mm:ss, optional fractional seconds, and an optional time zone.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z| UTC|[+-]\d\d:\d\d)?\z"
)
EPOCH_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"

MICROS_PER_UNIT = {"s": 1_000_000, "ms": 1_000, "us": 1}
SECONDS_PER_DAY = 86_400

UNIX_EPOCH = datetime(1970, 1, 1)
# A Monday midnight that precedes every event, so that elapsed seconds are never negative.
CALENDAR_START = datetime(1, 1, 1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def from_epoch(epoch_time: Column, unit: str = "ns") -> Column:
    """Convert Unix time in ``s``, ``ms``, ``us`` or ``ns`` to a UTC ``timestamp_ntz``, floored to microseconds."""
    if unit == "ns":
        nanos = epoch_time.try_cast("bigint")
        micros = call_function("div", nanos, lit(1000)) - (nanos % 1000 < 0).cast("int")
    elif unit in MICROS_PER_UNIT:
        micros = try_multiply(
            epoch_time, lit(MICROS_PER_UNIT[unit]).cast("bigint")
        ).try_cast("bigint")
    else:
        raise ValueError(f"Epoch unit must be s, ms, us or ns, not {unit!r}")
    return timestamp_literal(UNIX_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware Spark ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch(unix_micros(instant), "us")


def parse_timestamp(
    text: Column, extra_formats: Sequence[str] = (), epoch_unit: str | None = None
) -> Column:
    """Parse a string as a UTC ``timestamp_ntz``, or null if invalid. Offsets are applied; the default zone is UTC.

    ``extra_formats`` are Spark datetime patterns without a time zone, used as fallbacks for non-standard strings.
    If ``epoch_unit`` is set, numeric strings are parsed with ``from_epoch`` and must fall in years 1 to 9999.
    """
    offset = make_dt_interval(
        hours=substring(text, -5, 2).try_cast("int"),
        mins=substring(text, -2, 2).try_cast("int"),
    )
    sign = substring(text, -6, 1)
    local_ts = text.try_cast("timestamp_ntz")
    utc_ts = (
        when(sign == "+", local_ts - offset)
        .when(sign == "-", local_ts + offset)
        .otherwise(local_ts)
    )
    fallbacks = [
        from_instant(try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X")))
        for pattern in extra_formats
    ]
    parsed_ts = coalesce(when(text.rlike(TIMESTAMP_PATTERN), utc_ts), *fallbacks)
    if epoch_unit is None:
        return parsed_ts
    epoch_ts = from_epoch(text.try_cast("decimal(26,6)"), epoch_unit)
    in_range = epoch_ts.between(
        timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    )
    return when(text.rlike(EPOCH_PATTERN), when(in_range, epoch_ts)).otherwise(
        parsed_ts
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds with microsecond precision; negative if ``end`` precedes ``start``."""
    return (end - start).cast("decimal(20,6)").cast("double")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour days, rounded down: 23:00 to 01:00 the next day is 0."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-length bucket containing ``timestamp``, counted from ``CALENDAR_START``."""
    return floor(
        (timestamp - timestamp_literal(CALENDAR_START)).cast("bigint") / bucket_seconds
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(timestamp, "month")


def format_month(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(month_start(timestamp), "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``: 31 December to 1 January is 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array with the first day of each month from ``start`` to ``end`` inclusive."""
    return transform(
        sequence(lit(0), calendar_months_between(start, end)),
        lambda n: add_months(month_start(start), n),
    )
