"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EVENTS_SCHEMA = "user_id bigint, event_type string, timestamp timestamp_ntz"
PRICED_EVENTS_SCHEMA = f"{EVENTS_SCHEMA}, price double"
RFM_SCHEMA = "user_id bigint, recency bigint, frequency bigint, monetary double"

# Disable partition coalescing and automatic broadcast joins, which Spark would otherwise apply to small test inputs.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

BASE_TIMESTAMP = datetime(2024, 1, 1)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight on Monday, 1 January 2024."""
    return BASE_TIMESTAMP + timedelta(**offset)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = EVENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def arrow_table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        arrow_table_to_rows((df.select(*columns) if columns else df).toArrow()),
        key=_sort_key,
    )


def run_duckdb_query(
    sql: str, data_dir: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``, checking the column names against ``columns`` if given."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        assert columns is None or list(result.columns) == list(
            columns
        ), f"{result.columns} != {columns}"
        return result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = (
        arrow_table_to_rows(actual.toArrow())
        if isinstance(actual, DataFrame)
        else actual
    )
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df, run_duckdb_query(sql, data_dir, df.columns))


def write_files(directory: Path, files: dict[str, str], encoding: str = "utf-8") -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode(encoding))
    return str(directory)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, omitting the initial plans that AQE replaced."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: Sequence) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if value is None or value != value:
            return 1, value is None
        return 0, float(f"{round(value, 9):.8g}") if isinstance(value, float) else value

    return [value_sort_key(value) for value in row]
