"""Cast the string fields of CSV exports to their data types and track unparseable values."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullifzero,
    regexp_replace,
    struct,
    when,
)

from footfall.functions.columns import named
from footfall.functions.timestamps import parse_timestamp
from footfall.sources.schema import FLOAT_TYPES

log = logging.getLogger(__name__)

UNPARSEABLE_COLUMN = "unreadable_fields"

# Types of the standard numeric columns. All other columns except the timestamp remain strings.
COLUMN_TYPES = {
    "user_id": "bigint",
    "product_id": "bigint",
    "category_id": "bigint",
    "quantity": "bigint",
    "price": "double",
    "revenue": "double",
}

# Stricter than a cast to double, which also accepts Java literals such as "5f" and "0x1p3".
NUMBER_PATTERN = r"\A\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*\z"
INTEGRAL_DECIMAL_PATTERN = r"\A([+-]?\d+)\.0+\z"


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading a CSV export.

    ``aliases`` and ``column_types`` extend the defaults. ``infer_types`` makes an extra pass to detect which remaining
    columns are numeric. With ``text_ids``, ``user_id`` can be any string, and ``17.0`` is normalized to ``17``.
    ``time_formats`` lists additional Spark patterns for ``timestamp``; ``epoch_unit`` also allows Unix epoch values in
    ``s``, ``ms``, ``us`` or ``ns``. ``block_bytes`` limits how much a task reads at once and doesn't affect results.
    With ``gzip``, the files are compressed and named ``*.csv.gz``; each is read by a single task.
    """

    encoding: str = "UTF-8"
    aliases: Mapping[str, str] = field(default_factory=dict)
    column_types: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = False
    text_ids: bool = False
    time_formats: Sequence[str] = ()
    epoch_unit: str | None = None
    block_bytes: int = 32 * 2**20
    gzip: bool = False


DEFAULT_OPTIONS = CsvOptions()


def parse_fields(
    raw_df: DataFrame, options: CsvOptions = DEFAULT_OPTIONS, keep_text: bool = False
) -> DataFrame:
    """Parse the numeric and timestamp columns. Unparseable values become null.

    Adds an ``UNPARSEABLE_COLUMN`` struct with a field per typed column, holding the raw string if it was unparseable or
    infinite, and null otherwise. With ``keep_text``, the struct is added but the columns keep their raw strings.
    """
    types = {**COLUMN_TYPES, **options.column_types}
    if options.infer_types:
        types |= _infer_column_types(
            raw_df,
            [name for name in raw_df.columns if name not in (*types, "timestamp")],
        )
    typed_columns = {name: _cast_field(name, dtype) for name, dtype in types.items()}
    typed_columns["timestamp"] = parse_timestamp(
        col("timestamp"), options.time_formats, options.epoch_unit
    )
    if options.text_ids:
        typed_columns["user_id"] = regexp_replace(
            "user_id", INTEGRAL_DECIMAL_PATTERN, "$1"
        )
    typed_columns = {
        name: typed_columns[name] for name in raw_df.columns if name in typed_columns
    }
    parsed_df = raw_df.withColumns(
        {**typed_columns, UNPARSEABLE_COLUMN: struct(*map(named, typed_columns))}
    )
    float_columns = {name for name, dtype in parsed_df.dtypes if dtype in FLOAT_TYPES}

    def get_unparseable_value(name: str) -> Column:
        is_infinite = (
            F.abs(named(name)) == math.inf if name in float_columns else lit(False)
        )
        return when(
            named(name).isNull() | is_infinite, col(UNPARSEABLE_COLUMN)[name]
        ).alias(name)

    raw_columns = {
        name: col(UNPARSEABLE_COLUMN)[name] for name in typed_columns if keep_text
    }
    return parsed_df.withColumns(
        {
            **raw_columns,
            UNPARSEABLE_COLUMN: struct(*map(get_unparseable_value, typed_columns)),
        }
    )


def unparseable_count_columns(parsed_df: DataFrame) -> dict[str, Column]:
    """Return an aggregate expression counting unparseable values for each column typed by ``parse_fields``."""
    return {
        name: F.count(col(UNPARSEABLE_COLUMN)[name])
        for name in parsed_df.schema[UNPARSEABLE_COLUMN].dataType.names
    }


def warn_unparseable_fields(source: str, counts: Mapping[str, int | None]) -> None:
    """Log a warning for each column with unparseable values."""
    for name, count in counts.items():
        if count:
            log.warning("%s: column %s has %d unreadable fields", source, name, count)


def _cast_field(name: str, dtype: str) -> Column:
    value = named(name)
    return (
        when(value.rlike(NUMBER_PATTERN), value) if dtype in FLOAT_TYPES else value
    ).try_cast(dtype)


def _infer_column_types(raw_df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest numeric type that fits all values of each column, omitting columns with no such type."""

    def infer_numeric_type(name: str) -> Column:
        non_null_count = nullifzero(F.count(named(name)))
        return coalesce(
            *[
                when(F.count(_cast_field(name, dtype)) == non_null_count, dtype)
                for dtype in ("bigint", "double")
            ]
        )

    inferred_types = (
        raw_df.agg(*map(infer_numeric_type, names)).first() if names else ()
    )
    return {name: dtype for name, dtype in zip(names, inferred_types) if dtype}
