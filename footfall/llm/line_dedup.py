"""Exact and near-duplicate line removal, using only built-in Spark functions.

Exact duplicates are combined map-side before the first shuffle, and lines are shuffled as hashes. The distinct lines
then go through the edit-distance join in ``footfall.llm.edit_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    first,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from footfall.frames import broadcast_if_small
from footfall.llm.edit_join import find_near_duplicate_lines, segment_keys
from footfall.llm.lookups import lookup_join
from footfall.llm.text import (
    projection_barrier,
    digest,
    document_key,
    let,
    text_or_empty,
    unique_column_name,
)
from footfall.workspace import materialize, scratch_table

MAX_EDITS = 2
MIN_CHARS = 20


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    report_column: str | None = None,
) -> DataFrame:
    """Return all rows of ``docs``, removing lines from ``text`` that duplicate an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first) and position. A line is removed if it equals
    an earlier line, or if both have at least ``min_chars`` characters and are within edit distance ``max_edits``, even
    if the earlier line is itself removed. Blank lines and null texts are preserved. Rows with the same id and text
    count as one document and get the same result; different texts with the same id are ordered by their hash.

    ``report_column`` adds or replaces a column that lists the removed lines: the zero-based ``line_no``, and whether
    the line was an ``exact`` duplicate.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    removed_lines = sort_array(collect_set(struct("line_no", "exact"))).alias(
        removed_col
    )
    duplicates_by_doc = materialize(
        _find_duplicate_lines(docs, max_edits, min_chars)
        .groupBy("document")
        .agg(removed_lines)
    )
    joined = lookup_join(
        docs, document_key(), duplicates_by_doc, "left", size(removed_col)
    )

    deduped_text = _remove_lines(col("text"), col(removed_col).line_no)
    updates = {
        "text": when(col(removed_col).isNull(), col("text")).otherwise(deduped_text)
    }
    if report_column:
        updates[report_column] = coalesce(removed_col, array())
    return joined.withColumns(updates).drop(*{removed_col} - {report_column})


def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the ``document`` and ``line_no`` of each line to remove, and whether it is an ``exact`` duplicate."""
    if min_chars <= max_edits:
        raise ValueError(
            f"min_chars must exceed max_edits ({max_edits}), or any short line would repeat any other"
        )
    lines = _explode_lines(docs)
    keyed = lines.withColumn(
        "keys", segment_keys(col("line"), col("length"), max_edits, min_chars)
    )
    aggregated = keyed.groupBy("digest").agg(
        F.min("place").alias("first"),
        count("*").alias("copies"),
        first("keys").alias("keys"),
    )
    with scratch_table(aggregated) as distinct_lines:
        near_dups = find_near_duplicate_lines(
            distinct_lines, lines, max_edits, min_chars
        ).withColumn("near", lit(True))
        exact_dups = distinct_lines.filter("copies > 1").select(
            "digest", "first", lit(False).alias("near")
        )
        duplicates = materialize(
            exact_dups.unionByName(near_dups)
            .groupBy("digest", "first")
            .agg(F.max("near").alias("near"))
        )
    flagged = lines.join(broadcast_if_small(duplicates), "digest").withColumn(
        "exact", col("place") != col("first")
    )
    return flagged.filter("exact OR near").select(
        "place.document", "place.line_no", "exact"
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position in the corpus as ``place``."""
    projection = projection_barrier(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    lines = docs.select(projection).select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(btrim("line", lit(" \t\r")) != "").select(
        struct("document", "line_no").alias("place"),
        digest(col("line")).alias("digest"),
        "line",
        length("line").alias("length"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
