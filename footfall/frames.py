"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from footfall.functions.columns import bloom_filter_mask, named, bloom_might_contain

EXPANSION_BLOCK = 10_000
MAX_BROADCAST_ROWS = 1_000_000

# Maximum Bloom filter size in 64-bit words. The false positive rate stays below 3% for up to 30 million keys.
MAX_FILTER_WORDS = 2**22


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so that no Python worker is needed."""
    values = array(*[struct(*map(lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``. Matching is case-sensitive, and missing columns are null."""
    columns = [
        (named(field.name) if field.name in df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return df.select(columns)


def is_broadcastable(
    lookup_df: DataFrame, entries_per_row: Column | None = None
) -> bool:
    """Check by row count whether a narrow, materialized table is small enough to broadcast.

    For rows that contain arrays, ``entries_per_row`` gives each row's weight in the count.
    """
    size = (
        lookup_df.count()
        if entries_per_row is None
        else lookup_df.agg(F.sum(entries_per_row)).first()[0] or 0
    )
    return size <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes ``is_broadcastable``; otherwise leave it to be shuffled."""
    return broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def bloom_prefilter(
    large_df: DataFrame, small_df: DataFrame, key_hash: Column, passing: bool = True
) -> DataFrame:
    """Return rows of ``large_df`` whose 64-bit hash occurs in ``small_df``, plus some false positives.

    Broadcasts a Bloom filter to avoid shuffling ``large_df``. The filter's size is bounded regardless of the row count
    of ``small_df``. With ``passing=False``, returns the rejected rows instead, which are guaranteed to have no match.
    """
    word_index = pmod(key_hash, lit(MAX_FILTER_WORDS))
    bloom_df = small_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bloom_filter_mask(key_hash)).alias("_bits")
    )
    might_match = (word_index == bloom_df["_word"]) & bloom_might_contain(
        key_hash, bloom_df["_bits"]
    )
    return large_df.join(
        broadcast(bloom_df), might_match, "left_semi" if passing else "left_anti"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(join_keys)}
    join_conditions = [
        named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def attach_group_stats(
    rows: DataFrame, figures: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add group statistics to each row. Without ``by``, ``figures`` must be one row and is used as a scalar subquery."""
    if by:
        return join_null_safe(rows, figures, by)
    with_stats_df = rows.withColumn("_figures", figures.select(struct("*")).scalar())
    return with_stats_df.select("*", "_figures.*").drop("_figures")


def global_max(df: DataFrame, column: str) -> Column:
    """Return the column's maximum as a scalar subquery, for plans that use all columns of ``df``.

    Selecting the entire row keeps this branch of the plan identical to the main one, so Spark computes ``df`` only once.
    """
    return df.agg(max_by(struct("*"), column)).scalar()[column]


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, stored in ``output_col``.

    Ranges are split into blocks and repartitioned, so a long range doesn't cause task skew.
    """
    blocks_df = df.filter(first <= last).withColumn(
        "_block", explode(sequence(first, last, lit(EXPANSION_BLOCK)))
    )
    block_values = sequence(
        "_block", least(col("_block") + (EXPANSION_BLOCK - 1), last)
    )
    repartitioned_df = blocks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.withColumn(output_col, explode(block_values)).drop("_block")
