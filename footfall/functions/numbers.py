"""Currency, percentage and rounding expressions whose results are independent of summation order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    coalesce,
    exp,
    lit,
    rint,
    sequence,
    try_divide,
    when,
)

NOISE_DIGITS = 8


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so the range check also excludes NaN."""
    return (value > -math.inf) & (value < math.inf)


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, returning null for non-finite values.

    Whole cents become exact integers, so their sum is exact in any order (up to 2**53 cents) at the speed of
    double arithmetic. Fractional cents are preserved.
    """
    cents = amount * 100.0
    rounded_cents = rint(cents)
    return when(
        is_finite(amount),
        when(rounded_cents / 100 == amount, rounded_cents).otherwise(cents),
    )


def from_cents(cents: Column) -> Column:
    """Convert a sum of ``to_cents`` values to an amount rounded to cents. A null (empty) sum becomes 0."""
    return coalesce(rint(cents) / 100, lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``percent`` of two counts, rounded half-even to 2 decimals. Dividing once keeps true ties exact."""
    return rint(try_divide(part * 10_000.0, total)) / 100


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round half-even, first removing floating-point error that would otherwise affect tie-breaking."""
    return bround(bround(value, digits + NOISE_DIGITS), digits)


def kolmogorov_tail(x: Column) -> Column:
    """Compute the survival function P(K > x) of the Kolmogorov distribution.

    Returns 1 for x < 0.2, where the series converges slowly and equals 1 to 12 digits.
    """
    series = aggregate(
        sequence(lit(1), lit(100)),
        lit(0.0),
        lambda acc, k: acc - F.pow(-1.0, k) * exp(F.pow(k * x, 2.0) * -2.0),
    )
    return when(x < 0.2, 1.0).otherwise(series * 2.0)
