"""Joins between documents and a narrow lookup table that avoid shuffling unmatched documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from footfall.frames import is_broadcastable, bloom_prefilter, union_by_name
from footfall.llm.text import projection_barrier, unique_column_name

# Above this many keys, the false positive rate of ``bloom_prefilter`` would exceed one third.
MAX_SIFTED_KEYS = 100_000_000


def lookup_join(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    how: str,
    entries: Column | None = None,
) -> DataFrame:
    """Join ``rows`` on ``key`` to the first column of a materialized ``lookup`` table (inner, left, semi or anti).

    That column must have the key's type and is dropped from the result. The lookup table is broadcast if it passes
    ``is_broadcastable``. Otherwise only a Bloom filter of its keys is broadcast, and only rows that pass the filter are
    shuffled; a left or anti join then scans ``rows`` twice. Above ``MAX_SIFTED_KEYS`` keys, this falls back to a full
    shuffle join. All strategies return the same result.
    """
    key_col = unique_column_name(rows, unique_column_name(lookup, "lookup_key"))
    can_broadcast = is_broadcastable(lookup, entries)
    lookup = lookup.toDF(key_col, *lookup.columns[1:])
    if can_broadcast or lookup.count() > MAX_SIFTED_KEYS:
        return rows.join(
            broadcast(lookup) if can_broadcast else lookup, key == col(key_col), how
        ).drop(key_col)

    keyed = rows.select("*", projection_barrier(key.alias(key_col)))
    key_hash = xxhash64(key_col)
    parts = [bloom_prefilter(keyed, lookup, key_hash).join(lookup, key_col, how)]
    if how in ("left", "left_anti"):
        parts.append(bloom_prefilter(keyed, lookup, key_hash, passing=False))
    return union_by_name(parts).drop(key_col)
