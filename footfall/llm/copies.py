"""Skew handling for *heavy duplicates*: rows repeated so often that their copies would overload a single task.

Identical rows have the same hash and sort together, so no content-based partitioning can split them. Random salting
could, but would drop or duplicate rows when a failed task is retried. Instead, each group of heavy duplicates is
aggregated map-side into one row with a count. All other rows are left unchanged, and only their hashes are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from footfall.frames import explode_range
from footfall.llm.lookups import lookup_join
from footfall.workspace import materialize

CROWD_BYTES = 8 << 20


class HeavyDuplicateSplit(NamedTuple):
    """A table split into heavy duplicates and all other rows."""

    counted: (
        DataFrame | None
    )  # one row per heavy duplicate group with its ``count``, or None if there are none
    others: DataFrame
    n_bytes: int  # size of the whole table

    def collapsed(self) -> DataFrame:
        """Return the table with each heavy duplicate group deduplicated to one row."""
        return (
            self.others
            if self.counted is None
            else self.others.unionByName(self.counted.drop("count"))
        )

    def numbered(self) -> DataFrame:
        """Return all rows with a ``copy`` number to partition by: from 1 within a heavy duplicate group, otherwise 0."""
        others = self.others.withColumn("copy", lit(0).cast("bigint"))
        if self.counted is None:
            return others
        return others.unionByName(
            explode_range(self.counted, lit(1), col("count"), "copy").drop("count")
        )


def split_heavy_duplicates(
    rows: DataFrame, row_bytes: Column, threshold_bytes: int | None = None
) -> HeavyDuplicateSplit:
    """Split out the groups of duplicate rows whose total size exceeds ``threshold_bytes`` (default ``CROWD_BYTES``)."""
    row_hash = xxhash64(*rows.columns)
    group_sizes = rows.groupBy(row_hash.alias("row")).agg(
        count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
    )
    heavy_hash = when(
        (col("copies") > 1) & (col("bytes") > (threshold_bytes or CROWD_BYTES)),
        col("row"),
    )
    group_sizes = materialize(
        group_sizes.groupBy(heavy_hash.alias("crowd")).agg(
            F.sum("bytes").alias("bytes")
        )
    )
    n_heavy_groups, n_bytes = group_sizes.agg(
        count("crowd"), coalesce(F.sum("bytes"), lit(0))
    ).first()
    if not n_heavy_groups:
        return HeavyDuplicateSplit(None, rows, n_bytes)
    heavy_hashes = group_sizes.select("crowd")
    heavy_counts = materialize(
        lookup_join(rows, row_hash, heavy_hashes, "left_semi")
        .groupBy(rows.columns)
        .count()
    )
    return HeavyDuplicateSplit(
        heavy_counts, lookup_join(rows, row_hash, heavy_hashes, "left_anti"), n_bytes
    )
