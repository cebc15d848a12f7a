"""Find, load and write CSV exports with header rows.

Exports vary in their columns, column order and name casing, so each file is parsed with its own header and the results
are unioned by name. Files of any size are read in blocks, each parsed once by the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.functions.columns import named
from footfall.sources.arrow_files import list_file_sizes, open_input
from footfall.sources.csv_blocks import (
    CsvBlockReader,
    GzipCsvBlockReader,
    parse_records,
)
from footfall.sources.csv_fields import (
    DEFAULT_OPTIONS,
    UNPARSEABLE_COLUMN,
    CsvOptions,
    parse_fields,
)
from footfall.sources.files import Store
from footfall.sources.schema import nan_to_null, resolve_column_aliases

SOURCE_FILE = "source_file"
SOURCE_ORDER = "source_order"

# Strings that are read as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

# Smaller blocks aren't worth the task overhead. Opening a file costs about as much as reading a quarter of this size.
MIN_BLOCK_BYTES = 2**21
BATCH_ROWS = 20_000

BLOCK_INSPECTION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "stop": pa.int64(),
        "quoting": pa.list_(pa.bool_()),
        "header": pa.list_(pa.string()),
        "data_start": pa.int64(),
    }
)

# Quotes are escaped by doubling. Spark's defaults would trim strings, drop NULs and truncate times to milliseconds.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Gzip files aren't splittable, so cap each at a size suitable for a single task.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "250000",
}


@dataclass(frozen=True)
class CsvListing:
    """A directory listing: ``sizes`` of the CSV files to load, keyed by path, and the count of files of any type."""

    sizes: Mapping[str, int]
    from_subfolders: bool
    files_found: int


@dataclass(frozen=True)
class CsvLayout:
    """A file's normalized column names, data start offset, block boundaries, and quote state at each boundary."""

    columns: tuple[str, ...]
    data_start: int
    edges: tuple[int, ...]
    quoted: tuple[bool, ...]


def load_csv(
    spark: SparkSession, path: str, options: CsvOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Load typed records from one file, or from the files that ``find_csv_files`` selects in a directory."""
    return parse_fields(load_csv_as_text(spark, path, options), options).drop(
        UNPARSEABLE_COLUMN
    )


def load_csv_as_text(
    spark: SparkSession, path: str, options: CsvOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the same records as ``load_csv``, with all columns as strings."""
    listing = find_csv_files(spark, path, options)
    if not listing.sizes:
        raise FileNotFoundError(f"No CSV files in {path}")
    return read_text_fields(
        spark, inspect_files(spark, listing.sizes, options), options
    )


def find_csv_files(
    spark: SparkSession, path: str, options: CsvOptions = DEFAULT_OPTIONS
) -> CsvListing:
    """List a directory's top-level CSV files, falling back to all nested ones. A file path lists only that file."""
    path = Store(spark, path).qualified(path)
    all_files = list_file_sizes(path)
    suffix = ".csv.gz" if options.gzip else ".csv"
    csv_files = {
        file: size
        for file, size in all_files.items()
        if file.endswith(suffix) or file == path
    }
    top_level_files = {
        file: size
        for file, size in csv_files.items()
        if "/" not in file[len(path) + 1 :]
    }
    return CsvListing(
        top_level_files or csv_files,
        bool(csv_files and not top_level_files),
        len(all_files),
    )


def inspect_files(
    spark: SparkSession, sizes: Mapping[str, int], options: CsvOptions = DEFAULT_OPTIONS
) -> dict[str, CsvLayout]:
    """Return the layout of each non-blank file, keyed by path. Spark tasks scan the headers and block quote states."""
    encoding = options.encoding
    gzip = options.gzip
    block_bytes = _choose_block_size(spark, sizes.values(), options)

    def inspect_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input(block["path"]) as file:
                if gzip:
                    block.update(
                        header=GzipCsvBlockReader(file, encoding).header(),
                        data_start=0,
                        quoting=[False, False],
                    )
                else:
                    reader = CsvBlockReader(file, encoding)
                    if block["start"] == 0:
                        block["header"], block["data_start"] = reader.header()
                    is_last = block["stop"] >= file.size()
                    block["quoting"] = (
                        [False, False]
                        if is_last
                        else reader.quoting_after(block["start"], block["stop"])
                    )
            yield pa.RecordBatch.from_pylist([block], BLOCK_INSPECTION_SCHEMA)

    blocks = [
        {
            "path": path,
            "start": start,
            "stop": size if gzip else min(start + block_bytes, size),
        }
        for path, size in sizes.items()
        for start in range(0, size, block_bytes)
        if start == 0 or not gzip
    ]
    metadata_df = _partition_blocks(spark, blocks, block_bytes).mapInArrow(
        inspect_blocks, from_arrow_schema(BLOCK_INSPECTION_SCHEMA)
    )

    layouts = {}
    for path, (first_block, *other_blocks) in groupby(
        sorted(metadata_df.collect()), itemgetter("path")
    ):
        names = [
            name or f"_c{position}" for position, name in enumerate(first_block.header)
        ]
        columns = tuple(resolve_column_aliases(names, options.aliases))
        if len(set(columns)) < len(columns):
            raise ValueError(
                f"The header of {path} names a column twice: {first_block.header}"
            )
        if columns:
            quote_states = accumulate(
                [first_block, *other_blocks],
                lambda in_quotes, block: block.quoting[in_quotes],
                initial=False,
            )
            boundaries = 0, first_block.stop, *[block.stop for block in other_blocks]
            layouts[path] = CsvLayout(
                columns, first_block.data_start, boundaries, tuple(quote_states)
            )
    return layouts


def read_text_fields(
    spark: SparkSession,
    layouts: Mapping[str, CsvLayout],
    options: CsvOptions = DEFAULT_OPTIONS,
    sources: bool = False,
) -> DataFrame:
    """Read the files with all columns as strings and missing values as null.

    With ``sources``, add each record's ``source_file`` and a ``source_order`` that increases within that file.
    """
    unique_names = _deduplicate_column_names(
        name for layout in layouts.values() for name in layout.columns
    )
    provenance = (
        {SOURCE_FILE: pa.string(), SOURCE_ORDER: pa.int64()}
        if sources or not layouts
        else {}
    )
    encoding = options.encoding
    schema = pa.schema(
        {**dict.fromkeys(unique_names.values(), pa.string()), **provenance}
    )
    gzip = options.gzip
    decompressed_block_size = options.block_bytes

    def read_chunks(block: dict) -> Iterator[tuple[int, bytes]]:
        with open_input(block["path"]) as file:
            if gzip:
                yield from GzipCsvBlockReader(file, encoding).blocks(
                    decompressed_block_size
                )
            else:
                yield CsvBlockReader(file, encoding).block(
                    block["start"], block["stop"], block["quoted"], block["data_start"]
                )

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            for offset, text in read_chunks(block):
                fields = dict(
                    zip(block["columns"], parse_records(text, len(block["columns"])))
                )
                num_rows = len(fields[block["columns"][0]])
                if sources:
                    fields[SOURCE_FILE] = pa.repeat(block["path"], num_rows)
                    fields[SOURCE_ORDER] = range(offset, offset + num_rows)
                columns = [
                    fields.get(name, pa.nulls(num_rows, pa.string()))
                    for name in schema.names
                ]
                yield from pa.table(columns, schema=schema).to_batches(BATCH_ROWS)

    blocks = [
        {
            "path": path,
            "start": layout.edges[block_index],
            "stop": layout.edges[block_index + 1],
            "quoted": layout.quoted[block_index : block_index + 2],
            "data_start": layout.data_start,
            "columns": [unique_names[name] for name in layout.columns],
        }
        for path, layout in layouts.items()
        for block_index in range(len(layout.edges) - 1)
    ]
    block_bytes = _choose_block_size(
        spark, [layout.edges[-1] for layout in layouts.values()], options
    )
    raw_df = _partition_blocks(spark, blocks, block_bytes).mapInArrow(
        parse_blocks, from_arrow_schema(schema)
    )
    string_columns = [
        when(~named(name).isin(*NULL_MARKERS), named(name)).alias(name)
        for name in unique_names.values()
    ]
    return raw_df.select(*string_columns, *provenance)


def write_csv(
    df: DataFrame, path: str, encoding: str = "UTF-8", gzip: bool = False
) -> None:
    """Write a directory of CSV files with headers that round-trip losslessly, overwriting existing output.

    NaN is written as null. If ``df`` is sorted, reading the files in name order preserves the sort order.
    """
    Store(df.sparkSession, path).check_replaceable(path)
    options = WRITE_OPTIONS | GZIP_OPTIONS if gzip else WRITE_OPTIONS
    nan_to_null(df).write.options(encoding=encoding, **options).mode("overwrite").csv(
        path
    )


def _choose_block_size(
    spark: SparkSession, sizes: Iterable[int], options: CsvOptions
) -> int:
    """Choose a block size small enough to use every core, provided there is enough input."""
    return min(
        options.block_bytes,
        max(MIN_BLOCK_BYTES, sum(sizes) // spark.sparkContext.defaultParallelism + 1),
    )


def _partition_blocks(
    spark: SparkSession, blocks: Sequence[dict], block_bytes: int
) -> DataFrame:
    """Return one row per block, packed into partitions that each cover about ``block_bytes`` of input."""
    if not blocks:
        return spark.range(0)
    costs = [
        max(block["stop"] - block["start"], min(block_bytes, MIN_BLOCK_BYTES) // 4)
        for block in blocks
    ]
    partition_ids = [
        cumulative_cost // block_bytes
        for cumulative_cost in accumulate(costs[:-1], initial=0)
    ]
    block_table = pa.Table.from_pylist(blocks).append_column(
        "task", pa.array(partition_ids, pa.int32())
    )
    return spark.createDataFrame(block_table).repartitionById(
        partition_ids[-1] + 1, "task"
    )


def _deduplicate_column_names(names: Iterable[str]) -> dict[str, str]:
    """Map column names to unique ones. Spark is case-insensitive, so ``Price`` gets a suffix if ``price`` exists."""
    unique_names = dict.fromkeys(names)
    used_names = {SOURCE_FILE, SOURCE_ORDER, UNPARSEABLE_COLUMN}
    for name in sorted(unique_names, key=lambda name: name != name.lower()):
        candidate = name
        while candidate.lower() in used_names:
            candidate += "_"
        used_names.add(candidate.lower())
        unique_names[name] = candidate
    return unique_names
