"""Column expressions for word tokenization and document keys."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    md5,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_bytes(col_name: str = "text") -> Column:
    """Return the UTF-8 byte length of a text, plus one so that empty texts have a nonzero size."""
    return octet_length(text_or_empty(col_name)) + 1


def total_text_bytes(docs: DataFrame) -> int:
    """Return the sum of ``row_bytes`` over all documents."""
    return docs.agg(F.sum(row_bytes())).first()[0] or 0


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate``, but is safe only for pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def words_of(text: Column) -> Column:
    """Split text into words (runs of ASCII alphanumerics and non-ASCII characters), lowercasing ASCII letters."""
    return regexp_extract_all(lower_ascii(text), lit(f"[^{SEPARATORS}]+"), 0)


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of a text, for use as a join or grouping key."""
    return unhex(md5(text))


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def projection_barrier(*columns: Column) -> Column:
    """Project named columns through a generator so that Spark can't inline them into costlier downstream operators."""
    return inline(array(struct(*columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside lambdas, Spark would re-evaluate it at every reference."""
    return transform(array(value), lambda bound: body(bound))[0]
