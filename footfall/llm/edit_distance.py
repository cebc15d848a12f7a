"""Banded bit-parallel edit distance as a column expression.

Implements Myers' bit-vector algorithm on a diagonal band (Hyyrö, *A Bit-Vector Algorithm for Computing Levenshtein and
Damerau Edit Distances*, 2003). Each column of the band fits in a 64-bit integer, so the cost per character is a few
bitwise operations regardless of string length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    bitwise_not,
    call_function,
    encode,
    endswith,
    get,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    split,
    startswith,
    struct,
    when,
)

from footfall.llm.text import let

MAX_EDITS = 30


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The band holds 0 to {MAX_EDITS} edits, not {max_edits}")

    def distance_after_prefix(lengths: Column, prefix_len: Column) -> Column:
        suffix_len = _bisect_max_length(
            array_min(lengths) - prefix_len, lambda n: endswith(left, F.right(right, n))
        )
        return let(
            suffix_len,
            lambda n: let(
                trim_and_split(lengths, prefix_len, n),
                lambda pair: _bit_parallel_distance(pair, max_edits),
            ),
        )

    def trim_and_split(
        lengths: Column, prefix_len: Column, suffix_len: Column
    ) -> Column:
        parts = [
            text.substr(prefix_len + 1, lengths[i] - prefix_len - suffix_len)
            for i, text in enumerate((left, right))
        ]
        return array(*[array_remove(split(part, ""), "") for part in parts])

    def compute_distance(lengths: Column) -> Column:
        distance = let(
            common_prefix_length(left, right),
            lambda prefix_len: distance_after_prefix(lengths, prefix_len),
        )
        return when(F.abs(lengths[0] - lengths[1]) <= max_edits, distance).otherwise(
            max_edits + 1
        )

    return let(array(F.length(left), F.length(right)), compute_distance)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length in characters of the longest common prefix of two strings."""
    min_length = least(F.length(left), F.length(right))
    return let(
        min_length,
        lambda limit: _bisect_max_length(
            limit, lambda n: startswith(left, F.left(right, n))
        ),
    )


def bigram_parity_signature(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram toggles one bit.

    A substitution changes at most four bits and an insertion or deletion at most three, so comparing signatures
    cheaply prunes most candidate pairs.
    """

    def compute_signature(utf32_bytes: Column) -> Column:
        def toggle_bit(signature: Column, start: Column) -> Column:
            bit = pmod(F.hash(utf32_bytes.substr(start, lit(8))), lit(64))
            return signature.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("bigint"), bit)
            )

        return aggregate(
            sequence(lit(1), F.length(utf32_bytes), lit(4)),
            lit(0).cast("bigint"),
            toggle_bit,
        )

    return let(encode(text, "UTF-32"), compute_signature)


def _bisect_max_length(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest length up to ``limit`` that satisfies ``predicate``."""
    steps = lit([1 << power for power in reversed(range(30))])

    def try_extend(length: Column, step: Column) -> Column:
        return when(
            (length + step <= limit) & predicate(length + step), length + step
        ).otherwise(length)

    return aggregate(steps, lit(0), try_extend)


def _bit_parallel_distance(char_arrays: Column, max_edits: int) -> Column:
    """Return the edit distance between two character arrays, capped at ``max_edits + 1``.

    In column j of the DP matrix, bit b represents row ``j - max_edits + b``. ``rises`` and ``falls`` mark cells with a
    vertical delta of +1 and -1, and ``edits`` tracks the diagonal that ends in the last cell. ``edits`` never
    decreases, so the remaining steps are no-ops once it exceeds ``max_edits``.
    """
    row_chars = char_arrays[0]
    column_chars = char_arrays[1]
    band_width = 2 * max_edits + 1
    band_mask = lit((1 << band_width) - 1).cast("bigint")
    length_diff = size(row_chars) - size(column_chars)

    def build_state(
        rises: Column, falls: Column, edits: Column, column: Column
    ) -> Column:
        return struct(
            rises.alias("rises"),
            falls.alias("falls"),
            edits.alias("edits"),
            column.alias("column"),
        )

    def advance(state: Column, character: Column) -> Column:
        rises, falls = state.rises, state.falls

        def find_zero_diagonals(matches: Column) -> Column:
            carry = (matches.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return carry.bitwiseOR(matches).bitwiseOR(falls).bitwiseAND(band_mask)

        def next_state(diagonal_zero: Column) -> Column:
            horizontal_rises = falls.bitwiseOR(
                bitwise_not(diagonal_zero.bitwiseOR(rises))
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            return build_state(
                diagonal_zero.bitwiseAND(rises)
                .bitwiseOR(bitwise_not(shifted_zero.bitwiseOR(horizontal_rises)))
                .bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_rises),
                state.edits + 1 - getbit(diagonal_zero, max_edits + length_diff),
                state.column + 1,
            )

        match_bits = [
            when(
                get(row_chars, state.column + (bit - max_edits)) == character, 1 << bit
            )
            .otherwise(0)
            .cast("bigint")
            for bit in range(band_width)
        ]
        updated_state = let(
            let(reduce(add, match_bits), find_zero_diagonals), next_state
        )
        return when(state.edits > max_edits, state).otherwise(updated_state)

    initial_rises = lit((1 << band_width) - (1 << max_edits)).cast("bigint")
    initial_state = build_state(
        initial_rises, lit(0).cast("bigint"), greatest(length_diff, lit(0)), lit(0)
    )
    return aggregate(
        column_chars, initial_state, advance, lambda final_state: final_state.edits
    )
