"""An append-only event table, partitioned by month, with small-file compaction.

Each new batch is written to its own directory as an uncompacted (*loose*) batch. Compaction merges these into
monthly *segments*, then writes a manifest of all active segments. The manifest write is the commit point, so
compaction can be safely interrupted at any time.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count
from pyspark.sql.types import DateType, LongType, StructField, StructType

from footfall.functions.columns import row_hash
from footfall.functions.timestamps import month_start
from footfall.incremental.tables import BATCH_COLUMN, BatchTable
from footfall.session import run_concurrently
from footfall.sources.arrow_files import list_file_sizes
from footfall.sources.files import Store, escape_glob
from footfall.workspace import HIGH_COMPRESSION_CODEC

log = logging.getLogger(__name__)

MONTH_COLUMN = "event_month"
TARGET_FILE_BYTES = 256 * 2**20

MANIFEST_SCHEMA = "batches array<bigint>, segments array<string>"


class CompactionManifest(NamedTuple):
    """Compacted batch ids and the segment directories that contain them, relative to the table root."""

    batches: list[int]
    segments: list[str]


class MonthlyTable:
    """Stores rows that have a ``timestamp``, adding ``batch`` and ``MONTH_COLUMN``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._store = Store(spark, path)
        self._path = self._store.qualified(path)
        self._schema = StructType([*schema, StructField(MONTH_COLUMN, DateType())])
        self._loose = BatchTable(spark, self._path, self._schema)
        self._catalogues = BatchTable(
            spark, f"{self._path}/catalogues", StructType.fromDDL(MANIFEST_SCHEMA)
        )
        self._own_segments: set[str] = set()

    def batches(self) -> list[int]:
        """Return all committed batch ids in ascending order."""
        return self._catalogue.batches + self.loose_batches()

    def loose_batches(self) -> list[int]:
        return sorted(set(self._loose.batches()) - set(self._catalogue.batches))

    def write_all(
        self,
        batch_dfs: Mapping[int, DataFrame],
        derived_columns: Mapping[str, Column] | None = None,
    ) -> None:
        """Write new batches. Rebalancing produces well-sized files and splits skewed months across tasks.

        ``derived_columns`` are added after rebalancing to keep them out of the shuffle.
        """
        with_month_dfs = {
            batch: df.withColumn(MONTH_COLUMN, month_start("timestamp"))
            for batch, df in batch_dfs.items()
        }
        rebalanced_dfs = {
            batch: df.hint("rebalance", MONTH_COLUMN).withColumns(
                dict(derived_columns or {})
            )
            for batch, df in with_month_dfs.items()
        }
        self._loose.write_all(rebalanced_dfs, [MONTH_COLUMN])

    def read(self) -> DataFrame:
        """Return all rows. The DataFrame is valid until the next compaction."""
        return self._read(self.loose_batches(), self._catalogue.segments)

    def read_batch(self, batch: int) -> DataFrame:
        if batch in self._catalogue.batches:
            return self._read([], self._catalogue.segments).filter(
                col(BATCH_COLUMN) == batch
            )
        return self._loose.read([batch])

    def files_by_month(self) -> dict[date, list[int]]:
        """Return the sizes of the active data files, grouped by month."""
        return self._files(self.loose_batches(), self._catalogue.segments)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge uncompacted batches and small segments from the same months into files of about the target size.

        Segments with well-sized files aren't rewritten, so cost scales with the data added since the last compaction.
        New files are committed only after being verified against their sources. Replaced files are deleted if this
        instance wrote them; the rest are logged and listed by ``superseded``.
        """
        if not (uncompacted := self.loose_batches()):
            return
        affected_months = self._files(uncompacted, [])
        small_segments = [
            segment
            for segment in self._catalogue.segments
            for month, sizes in self._files([], [segment]).items()
            if month in affected_months
            and sum(sizes) < len(sizes) * target_file_bytes / 2
        ]
        new_segments = self._merge(
            self._read(uncompacted, small_segments),
            self._files(uncompacted, small_segments),
            target_file_bytes,
        )
        manifest = CompactionManifest(
            self.batches(),
            sorted({*self._catalogue.segments, *new_segments} - {*small_segments}),
        )
        self._catalogues.write(
            uncompacted[-1],
            self._spark.createDataFrame([manifest], MANIFEST_SCHEMA).repartition(1),
        )
        self._catalogue = manifest

        self._loose.discard_own_batches(before=uncompacted[-1] + 1)
        self._catalogues.discard_own_batches(before=uncompacted[-1])
        for segment in self._own_segments.intersection(small_segments):
            self._store.remove(f"{self._path}/{segment}")
        self._own_segments.update(new_segments)
        if orphaned_dirs := self.superseded():
            log.info(
                "%d folders of earlier runs are no longer read and may be deleted: %s",
                len(orphaned_dirs),
                ", ".join(orphaned_dirs),
            )

    def superseded(self) -> list[str]:
        """List orphaned directories that a compaction replaced or left uncommitted."""
        compacted = set(self._loose.batches()) & set(self._catalogue.batches)
        batch_dirs = [
            f"{self._path}/{BATCH_COLUMN}={batch}" for batch in sorted(compacted)
        ]
        active_dirs = {
            f"{self._path}/{segment}" for segment in self._catalogue.segments
        }
        return batch_dirs + sorted(
            set(self._store.matching(self._path, f"segments/*/{MONTH_COLUMN}=*"))
            - active_dirs
        )

    @cached_property
    def _catalogue(self) -> CompactionManifest:
        latest = self._catalogues.batches()[-1:]
        return (
            CompactionManifest(
                *self._catalogues.read(latest).drop(BATCH_COLUMN).first()
            )
            if latest
            else CompactionManifest([], [])
        )

    def _read(self, batches: Sequence[int], segments: Sequence[str]) -> DataFrame:
        uncompacted_df = self._loose.read(batches)
        if not segments:
            return uncompacted_df
        schema = StructType([*self._schema, StructField(BATCH_COLUMN, LongType())]).add(
            "merge", "string"
        )
        reader = self._spark.read.option("basePath", f"{self._path}/segments").schema(
            schema
        )
        compacted_df = reader.parquet(
            *[escape_glob(f"{self._path}/{segment}") for segment in segments]
        )
        return uncompacted_df.unionByName(compacted_df.drop("merge"))

    def _files(
        self, batches: Iterable[int], segments: Iterable[str]
    ) -> dict[date, list[int]]:
        sizes_by_month = defaultdict(list)
        for data_dir in [*[f"{BATCH_COLUMN}={batch}" for batch in batches], *segments]:
            for path, size in list_file_sizes(f"{self._path}/{data_dir}").items():
                if month_match := re.search(
                    rf"/{MONTH_COLUMN}=([-\d]+)/part-[^/]*$", path
                ):
                    sizes_by_month[date.fromisoformat(month_match[1])].append(size)
        return dict(sizes_by_month)

    def _merge(
        self,
        source_df: DataFrame,
        sizes_by_month: Mapping[date, list[int]],
        target_file_bytes: int,
    ) -> list[str]:
        """Write one segment per month without increasing the file count, then verify the row count and checksum.

        The input is already partitioned by month, so files are coalesced without a shuffle or sort.
        """
        if not sizes_by_month:
            return []
        merge_dir = f"segments/merge={uuid4().hex}"

        def write_segment(month: date) -> None:
            num_files = min(
                len(sizes_by_month[month]),
                -(-sum(sizes_by_month[month]) // target_file_bytes),
            )
            writer = (
                source_df.filter(col(MONTH_COLUMN) == month)
                .drop(MONTH_COLUMN)
                .coalesce(num_files)
                .write.option("maxRecordsPerFile", 0)
            )
            writer.parquet(
                f"{self._path}/{merge_dir}/{MONTH_COLUMN}={month}",
                compression=HIGH_COMPRESSION_CODEC,
            )

        run_concurrently(
            self._spark, [partial(write_segment, month) for month in sizes_by_month]
        )
        hash_expr = row_hash([*self._schema.names, BATCH_COLUMN])
        segments = [f"{merge_dir}/{MONTH_COLUMN}={month}" for month in sizes_by_month]
        source_stats, merged_stats = (
            df.agg(count("*"), bit_xor(hash_expr)).first()
            for df in (source_df, self._read([], segments))
        )
        if source_stats != merged_stats:
            raise OSError(
                f"The files merged into {self._path}/{merge_dir} differ from their sources, which stay in use"
            )
        return segments
