"""Jobs that process a directory of CSV exports, with one dataset per subdirectory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    substr,
    when,
)

from footfall.frames import conform_to_schema, create_literal_df, union_by_name
from footfall.functions.columns import named
from footfall.operators.cleaning import (
    add_calendar_columns,
    drop_invalid,
    drop_duplicates_by_hash,
)
from footfall.operators.profiling import load_stats_columns
from footfall.operators.sessions import sessionize
from footfall.reporting import log_summary, write_report
from footfall.session import run_concurrently
from footfall.sources.csv_fields import (
    UNPARSEABLE_COLUMN,
    parse_fields,
    unparseable_count_columns,
    warn_unparseable_fields,
)
from footfall.sources.csv_files import (
    SOURCE_FILE,
    SOURCE_ORDER,
    CsvLayout,
    CsvListing,
    find_csv_files,
    inspect_files,
    read_text_fields,
)
from footfall.sources.files import Store, base_name
from footfall.sources.schema import (
    MissingColumnsError,
    find_missing_columns,
    build_schema_report,
)
from footfall.sources.tables import EXPORT_SCHEMA
from footfall.workspace import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    new_scratch_path,
    scratch_table,
)

log = logging.getLogger(__name__)

INVENTORY_SCHEMA = (
    "files_found bigint, files_loaded bigint, from_subfolders boolean, records bigint"
)
VALIDATION_SCHEMA = (
    "column_name string, present boolean, null_rows bigint, dataset_valid boolean"
)
AUDIT_SCHEMA = "file_path string, column_name string, missing bigint, readable bigint, unreadable bigint, first_unreadable string"
PROCESSED_SCHEMA = (
    "user_id bigint, event_type string, timestamp timestamp_ntz, price double, quantity bigint, "
    "session_id string, date date, hour int, day_of_week int, week int, month int"
)
AUDITED_COLUMNS = (
    "user_id",
    "product_id",
    "category_id",
    "quantity",
    "price",
    "timestamp",
)


@dataclass(frozen=True)
class Dataset:
    """An export subdirectory and the CSV files selected for loading."""

    name: str
    folder: str
    listing: CsvListing
    files: Mapping[str, CsvLayout]

    def has_required_columns(self) -> bool:
        """Return whether each required column appears in at least one file, logging a warning if any are missing."""
        columns = list(
            dict.fromkeys(
                name for layout in self.files.values() for name in layout.columns
            )
        )
        if missing := find_missing_columns(columns):
            log.warning(
                "%s", MissingColumnsError(f"Dataset {self.name}", missing, columns)
            )
        return not missing


def export_inventory(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Count the files found, files loaded and data records in each dataset."""

    def build_inventory(dataset: Dataset) -> DataFrame:
        return read_text_fields(spark, dataset.files).agg(
            lit(dataset.listing.files_found).alias("files_found"),
            lit(len(dataset.listing.sizes)).alias("files_loaded"),
            lit(dataset.listing.from_subfolders).alias("from_subfolders"),
            count("*").alias("records"),
        )

    return _map_datasets(spark, exports_dir, build_inventory, INVENTORY_SCHEMA)


def validate_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Report, per dataset, whether each required column appears in any file and how many of its values are null."""

    def validate(dataset: Dataset) -> DataFrame | None:
        if not dataset.listing.sizes:
            return None
        report = build_schema_report(read_text_fields(spark, dataset.files))
        return report.withColumn("dataset_valid", lit(dataset.has_required_columns()))

    return _map_datasets(spark, exports_dir, validate, VALIDATION_SCHEMA)


def load_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load all datasets into one typed, uncleaned DataFrame, logging record and invalid timestamp counts per file."""

    def load(dataset: Dataset) -> DataFrame | None:
        if not dataset.files:
            return None
        records = parse_fields(read_text_fields(spark, dataset.files, sources=True))
        records = materialize(
            conform_to_schema(records, f"{EXPORT_SCHEMA}, {SOURCE_FILE} string")
        )
        log_summary(
            f"Files of dataset {dataset.name}",
            records.groupBy(SOURCE_FILE).agg(*load_stats_columns()),
        )
        return records

    return _map_datasets(spark, exports_dir, load, EXPORT_SCHEMA)


def audit_export_fields(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing, parseable and unparseable values per file and typed column, and report the first unparseable one.

    Records with parse errors are written to ``output_dir/<dataset>/unreadable_records`` with the failing column names.
    """
    output_dir = output_dir or new_scratch_path(spark, "audit")

    def audit(dataset: Dataset) -> DataFrame | None:
        files = dataset.files.items()
        file_columns = [
            (path, name)
            for path, layout in files
            for name in AUDITED_COLUMNS
            if name in layout.columns
        ]
        if not file_columns:
            return None
        columns = list(dict.fromkeys(name for _, name in file_columns))
        relative_path = substr(
            SOURCE_FILE, lit(len(dataset.folder) - len(dataset.name) + 1)
        )
        raw_records = read_text_fields(spark, dataset.files, sources=True)
        with scratch_table(parse_fields(raw_records, keep_text=True)) as records:
            failed_columns = concat_ws(
                ", ",
                *[
                    when(col(UNPARSEABLE_COLUMN)[name].isNotNull(), name)
                    for name in columns
                ],
            )
            bad_records = records.withColumns(
                {UNPARSEABLE_COLUMN: failed_columns, SOURCE_FILE: relative_path}
            ).filter(col(UNPARSEABLE_COLUMN) != "")
            write_report(
                bad_records.drop(SOURCE_ORDER),
                "unreadable_records",
                f"{output_dir}/{dataset.name}",
            )
            counts = records.groupBy(SOURCE_FILE).agg(
                array(*map(_field_audit_counts, columns)).alias("tallies")
            )
            counts = materialize(counts.select(SOURCE_FILE, inline("tallies")))
        warn_unparseable_fields(
            f"Dataset {dataset.name}",
            dict(counts.groupBy("column_name").sum("unreadable").collect()),
        )
        headers = spark.createDataFrame(
            pa.table(list(zip(*file_columns)), [SOURCE_FILE, "column_name"])
        )
        return (
            headers.join(counts, headers.columns, "left")
            .fillna(0)
            .withColumn("file_path", relative_path)
        )

    return _map_datasets(spark, exports_dir, audit, AUDIT_SCHEMA)


def process_exports(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and sessionize each valid dataset, and write it to ``output_dir/<dataset>/processed_events``."""
    output_dir = output_dir or new_scratch_path(spark, "processed")

    def process(dataset: Dataset) -> DataFrame | None:
        if not dataset.listing.sizes or not dataset.has_required_columns():
            return None
        with cleaned_once(
            parse_fields(read_text_fields(spark, dataset.files)),
            f"Dataset {dataset.name}",
        ) as events:
            processed = materialize(sessionize(add_calendar_columns(events)))
        write_report(processed, "processed_events", f"{output_dir}/{dataset.name}")
        return processed

    return _map_datasets(spark, exports_dir, process, PROCESSED_SCHEMA)


@contextmanager
def cleaned_once(records: DataFrame, source: str) -> Iterator[DataFrame]:
    """Yield the valid, deduplicated events from the output of ``parse_fields``.

    Events are staged in Parquet for the duration of the context so that the CSV text is read only once.
    Logs row counts before and after cleaning, the time range and unparseable value counts per column.
    """
    count_exprs = unparseable_count_columns(records)
    with ExitStack() as stack:
        with scratch_table(records, HIGH_COMPRESSION_CODEC) as parsed:
            stats = parsed.agg(
                *load_stats_columns(), array(*count_exprs.values()).alias("unreadable")
            ).first()
            deduplicated = drop_duplicates_by_hash(
                drop_invalid(parsed.drop(UNPARSEABLE_COLUMN))
            )
            events = stack.enter_context(
                scratch_table(deduplicated, HIGH_COMPRESSION_CODEC)
            )
        clean_count = events.count()
        log.info(
            "%(source)s: %(raw_rows)d records, %(missing_times)d without a valid time, "
            "from %(first_time)s to %(last_time)s; %(kept)d events after cleaning",
            {"source": source, "kept": clean_count, **stats.asDict()},
        )
        warn_unparseable_fields(source, dict(zip(count_exprs, stats.unreadable)))
        if stats.raw_rows and not clean_count:
            log.warning(
                "%s: none of its %d records is usable; check its ids and times",
                source,
                stats.raw_rows,
            )
        yield events


def _field_audit_counts(name: str) -> Column:
    unparseable = col(UNPARSEABLE_COLUMN)[name]
    return struct(
        lit(name).alias("column_name"),
        count_if(col(name).isNull()).alias("missing"),
        (count(name) - count(unparseable)).alias("readable"),
        count(unparseable).alias("unreadable"),
        min_by(unparseable, when(unparseable.isNotNull(), col(SOURCE_ORDER))).alias(
            "first_unreadable"
        ),
    )


def _map_datasets(
    spark: SparkSession,
    exports_dir: str,
    job: Callable[[Dataset], DataFrame | None],
    schema: str,
) -> DataFrame:
    """Run ``job`` on all datasets concurrently and union the results."""
    schema = f"dataset string, {schema}"

    def run_job(folder: str) -> DataFrame | None:
        name = base_name(folder)
        listing = find_csv_files(spark, folder)
        if not listing.sizes:
            log.warning("Dataset %s has no CSV files", name)
        result = job(
            Dataset(name, folder, listing, inspect_files(spark, listing.sizes))
        )
        return (
            None
            if result is None
            else conform_to_schema(result.withColumn("dataset", lit(name)), schema)
        )

    _, folders = Store(spark, exports_dir).children(exports_dir)
    results = run_concurrently(spark, [partial(run_job, folder) for folder in folders])
    return union_by_name(
        [result for result in results if result is not None]
        or [create_literal_df(spark, [], schema)]
    )
