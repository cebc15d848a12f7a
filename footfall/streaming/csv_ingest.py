"""Incremental ingestion of CSV exports from a watched directory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, struct, substr, to_json, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.frames import conform_to_schema
from footfall.functions.columns import named
from footfall.incremental.tables import BatchTable
from footfall.sources.arrow_files import list_file_sizes
from footfall.sources.csv_fields import DEFAULT_OPTIONS, CsvOptions, parse_fields
from footfall.sources.csv_files import (
    SOURCE_FILE,
    SOURCE_ORDER,
    inspect_files,
    read_text_fields,
)
from footfall.sources.files import Store
from footfall.sources.schema import REQUIRED_COLUMNS, find_missing_columns
from footfall.sources.tables import EXPORT_SCHEMA
from footfall.streaming.runner import start_foreach_batch
from footfall.workspace import new_scratch_path, scratch_table

FILES_PER_BATCH = 10_000

CLAIMED_FILES_SCHEMA = "file_path string, size bigint"
REJECTED_SCHEMA = "file_path string, record string"
FILE_STATUS_SCHEMA = (
    "file_path string, schema_valid boolean, accepted bigint, rejected bigint"
)


class CsvIngest:
    """Ingest each ``*.csv`` file under a directory exactly once, using its own header, into three tables.

    ``events`` stores typed records with a non-null user, event type and timestamp. ``rejected`` stores the
    remaining records as JSON. ``files`` stores accepted and rejected counts per file. Paths are relative to the
    watched directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        watched_dir: str,
        folder: str,
        schema: str = EXPORT_SCHEMA,
        options: CsvOptions = DEFAULT_OPTIONS,
    ):
        self.events = BatchTable(
            spark, f"{folder}/events", StructType.fromDDL(f"{schema}, file_path string")
        )
        self.rejected = BatchTable(
            spark, f"{folder}/rejected", StructType.fromDDL(REJECTED_SCHEMA)
        )
        self.files = BatchTable(
            spark, f"{folder}/files", StructType.fromDDL(FILE_STATUS_SCHEMA)
        )
        self._claims = BatchTable(
            spark, f"{folder}/claims", StructType.fromDDL(CLAIMED_FILES_SCHEMA)
        )
        self._spark = spark
        self._watched = (
            Store(spark, watched_dir).qualified(watched_dir).rstrip("/") + "/"
        )
        self._schema = schema
        self._options = options

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start polling the directory. Files must appear atomically, for example by being renamed to ``*.csv``.

        Spark's file source skips names that start with an underscore or a dot. The stream is therefore only a
        timer: each trigger lists the directory, and all progress is tracked in the persisted tables.
        """
        trigger_stream = (
            self._spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return start_foreach_batch(
            trigger_stream,
            lambda *_: self.catch_up(),
            new_scratch_path(self._spark, "watch"),
            interval,
        )

    def catch_up(self) -> None:
        """Ingest all pending files. Each batch records its file list first, so a restart replays the same files."""
        claimed_batch_ids = self._claims.batches()
        for batch_id in sorted(set(claimed_batch_ids) - set(self.files.batches())):
            self._take(batch_id)
        file_sizes = {
            path[len(self._watched) :]: size
            for path, size in list_file_sizes(self._watched).items()
        }
        listing = pa.table(
            {
                "file_path": pa.array(file_sizes, pa.string()),
                "size": pa.array(file_sizes.values(), pa.int64()),
            }
        )
        new_files = self._spark.createDataFrame(listing).filter(
            col("file_path").endswith(".csv")
        )
        new_files = new_files.join(
            self._claims.read(claimed_batch_ids), "file_path", "left_anti"
        ).toArrow()
        for batch_id, offset in enumerate(
            range(0, len(new_files), FILES_PER_BATCH), len(claimed_batch_ids)
        ):
            self._claims.write(
                batch_id,
                self._spark.createDataFrame(
                    new_files.slice(offset, FILES_PER_BATCH)
                ).coalesce(1),
            )
            self._take(batch_id)

    def _take(self, batch_id: int) -> None:
        claims_df = self._claims.read([batch_id])
        file_sizes = {
            self._watched + claim.file_path: claim.size for claim in claims_df.collect()
        }
        layouts = inspect_files(self._spark, file_sizes, self._options)
        invalid_paths = [
            path
            for path in file_sizes
            if path not in layouts or find_missing_columns(layouts[path].columns)
        ]
        schema_valid = ~concat(lit(self._watched), "file_path").isin(invalid_paths)
        raw_df = read_text_fields(self._spark, layouts, self._options, sources=True)
        with scratch_table(self._judged(raw_df)) as records_df:
            self.events.write(
                batch_id, records_df.filter("record IS NULL").drop("record")
            )
            self.rejected.write(
                batch_id,
                records_df.filter("record IS NOT NULL").select("file_path", "record"),
            )
            counts_df = records_df.groupBy("file_path").agg(
                expr("count_if(record IS NULL) AS accepted"),
                expr("count(record) AS rejected"),
            )
            file_status_df = claims_df.select(
                "file_path", schema_valid.alias("schema_valid")
            )
            self.files.write(
                batch_id, file_status_df.join(counts_df, "file_path", "left").fillna(0)
            )

    def _judged(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw fields into typed records with their ``file_path``. ``record`` is set only for invalid rows."""
        raw_fields = struct(
            *map(named, sorted(raw_df.drop(SOURCE_FILE, SOURCE_ORDER).columns))
        )
        relative_path = substr(SOURCE_FILE, lit(len(self._watched) + 1))
        annotated_df = raw_df.withColumns(
            {"file_path": relative_path, "record": to_json(raw_fields)}
        )
        records_df = conform_to_schema(
            parse_fields(annotated_df, self._options),
            f"{self._schema}, {REJECTED_SCHEMA}",
        )
        is_invalid = expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))
        return records_df.withColumn("record", when(is_invalid, col("record")))
