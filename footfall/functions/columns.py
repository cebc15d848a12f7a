"""Helpers for column name quoting, hashing and seeded randomness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

DEFAULT_SEED = 42


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudo-random number in the open interval (0, 1).

    Unlike ``rand``, the result is deterministic regardless of row order, partitioning or task retries.
    """
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(2**52)


def row_hash(column_names: Sequence[str], seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash. Plain ``xxhash64`` skips nulls, so (null, x) and (x, null) would collide."""
    hash_args = [
        str(seed),
        *[f"{quoted(name)}, {quoted(name)} IS NULL" for name in column_names],
    ]
    return expr(f"xxhash64({', '.join(hash_args)})")


def bloom_filter_mask(key_hash: Column) -> Column:
    """Build the bitmask for a Bloom filter word, taking four bit positions from the upper half of a 64-bit hash."""
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(4)
    ]
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, position) for position in bit_positions],
    )


def bloom_might_contain(key_hash: Column, word: Column) -> Column:
    """Check whether all bits of the hash's ``bloom_filter_mask`` are set in a Bloom filter word."""
    return bloom_filter_mask(key_hash).bitwiseAND(bitwise_not(word)) == 0


def fingerprint_columns(
    column_names: Sequence[str], prefix: str = "_hash"
) -> dict[str, Column]:
    """Return two hash columns that form a 128-bit fingerprint for row comparison, with negligible collision risk."""
    return {f"{prefix}_{seed}": row_hash(column_names, seed) for seed in (0, 1)}
