"""Deterministic random sampling with an exact sample size.

Each row gets a sort key from a seeded hash, and the rows with the lowest keys are selected, so a sample doesn't
depend on row order, partitioning or task retries. Rows that are very unlikely to be selected are filtered out
before ranking, so only a candidate set slightly larger than the sample is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    expr,
    least,
    lit,
    log,
    row_number,
    sqrt,
)

from footfall.frames import attach_group_stats, broadcast_if_small, explode_range
from footfall.functions.columns import (
    DEFAULT_SEED,
    fingerprint_columns,
    named,
    uniform_hash,
)
from footfall.workspace import materialize

# Oversampling margin: the expected candidate count exceeds the sample size by this many standard deviations.
SHORTLIST_MARGIN = 6.0


def sample_by_key(
    df: DataFrame, n: int, key: str = "user_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``min(n, rows)`` rows from a DataFrame that has one row per ``key``."""
    row_count = df.count()
    if row_count <= n:
        return df
    sort_key = uniform_hash(seed, key)

    def draw_sample(margin: float) -> DataFrame:
        return (
            df.filter(sort_key < _oversampling_fraction(lit(n), lit(row_count), margin))
            .orderBy(sort_key, key)
            .limit(n)
        )

    return _sample_with_fallback(draw_sample, n)


def sample_user_histories(
    events: DataFrame, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all events for a uniform sample of exactly ``min(n, users)`` users."""
    sampled_users = sample_by_key(
        materialize(events.select("user_id").distinct()), n, seed=seed
    )
    return events.join(
        broadcast_if_small(sampled_users), "user_id", "left_semi"
    ).select(*map(named, events.columns))


def sample_by_stratum(
    df: DataFrame,
    stratum: str,
    cap: int = 200_000,
    key: str = "user_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a proportional stratified sample of about ``cap`` rows, each with its original ``stratum_size``.

    Each stratum contributes exactly ``max(1, floor(cap * stratum_size / rows))`` rows. If the input has at most
    ``cap`` rows, all are kept.
    """
    stratum_sizes = df.groupBy(stratum).agg(count("*").alias("stratum_size"))
    quota = expr(
        f"least(stratum_size, greatest(1, CAST(stratum_size AS decimal(19)) * {int(cap)} div _rows))"
    )
    quotas = materialize(
        attach_group_stats(stratum_sizes, df.agg(count("*").alias("_rows")))
        .withColumn("_quota", quota)
        .drop("_rows")
    )
    with_quotas = attach_group_stats(df, broadcast_if_small(quotas), [stratum])
    sort_key = uniform_hash(seed, key)
    stratum_rank = row_number().over(Window.partitionBy(stratum).orderBy(sort_key, key))

    def draw_sample(margin: float) -> DataFrame:
        candidates = with_quotas.filter(
            sort_key
            < _oversampling_fraction(col("_quota"), col("stratum_size"), margin)
        )
        return (
            candidates.withColumn("_place", stratum_rank)
            .filter("_place <= _quota")
            .drop("_place", "_quota")
        )

    return _sample_with_fallback(
        draw_sample, quotas.agg(F.sum("_quota")).first()[0] or 0
    )


def sample_exact_rows(df: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``min(n, rows)`` rows from a DataFrame with no key, treating duplicates as separate rows.

    Duplicates hash to the same value, and numbering them would shuffle them all to one task. Instead they
    are counted, and their sort keys are generated in ascending order: the spacings between the order statistics
    of c exponential variables are exponential with rate c, then c - 1, and so on (Renyi, 1953). Only rows whose
    smallest key is below the cutoff need more keys. Sampling runs on row fingerprints, and only the selected
    fingerprints are joined back to the full rows.
    """
    row_count = df.count()
    if row_count <= n:
        return df
    hashes = fingerprint_columns(df.columns, "_row")
    fingerprint_counts = (
        df.withColumns(hashes).groupBy(*hashes).agg(count("*").alias("_copies"))
    )

    def exponential_spacing(copy_index: Column) -> Column:
        return -log(uniform_hash(seed, *hashes, copy_index.cast("bigint"))) / (
            col("_copies") - copy_index
        )

    min_sort_key = -expm1(-exponential_spacing(lit(0)))
    sort_key = -expm1(
        -F.sum(exponential_spacing(col("_copy"))).over(
            Window.partitionBy(*hashes).orderBy("_copy")
        )
    )

    def draw_sample(margin: float) -> DataFrame:
        cutoff = _oversampling_fraction(lit(n), lit(row_count), margin)
        candidate_counts = fingerprint_counts.filter(min_sort_key < cutoff)
        copies = explode_range(
            candidate_counts, lit(0), least("_copies", lit(n)) - 1, "_copy"
        )
        candidates = copies.withColumn("_ticket", sort_key).filter(
            col("_ticket") < cutoff
        )
        return candidates.orderBy("_ticket", *hashes).limit(n).select(*hashes)

    sampled_hashes = broadcast_if_small(_sample_with_fallback(draw_sample, n))
    distinct_rows = (
        df.withColumns(hashes)
        .join(sampled_hashes, list(hashes), "left_semi")
        .dropDuplicates(list(hashes))
    )
    return distinct_rows.join(sampled_hashes, list(hashes)).select(
        *map(named, df.columns)
    )


def _oversampling_fraction(sample_size: Column, size: Column, margin: float) -> Column:
    return (sample_size + sqrt(sample_size + 1) * margin + margin**2) / size


def _sample_with_fallback(
    draw_sample: Callable[[float], DataFrame], expected_count: int
) -> DataFrame:
    """Sample from the candidates, falling back to all rows if there are too few. Prefiltering never changes the result."""
    sample = materialize(draw_sample(SHORTLIST_MARGIN))
    return (
        sample
        if sample.count() == expected_count
        else materialize(draw_sample(math.inf))
    )
