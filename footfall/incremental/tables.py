"""Crash-safe Parquet tables that are updated one numbered batch at a time.

Each batch is an ordinary Spark write to its own partition directory, ``batch=<number>``, and is committed once that
directory has a ``_SUCCESS`` marker. Readers never see a partially written batch, and a retry overwrites any partial
output. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from footfall.frames import bloom_prefilter, union_by_name
from footfall.session import run_concurrently
from footfall.sources.files import Store, escape_glob
from footfall.workspace import HIGH_COMPRESSION_CODEC

BATCH_COLUMN = "batch"
TOMBSTONE_COLUMN = "_removed"

# A keyed table is compacted into a new snapshot once this many change batches have accumulated.
MAX_CHANGE_BATCHES = 16


class BatchTable:
    """An append-only table. ``schema`` is needed only to read a table that may have no data files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._store = Store(spark, path)
        self._own_batches: set[int] = set()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            map(int, self._store.complete_partitions(self._path, BATCH_COLUMN))
        )

    def write(self, batch: int, rows: DataFrame) -> None:
        """Write ``rows`` as the given batch, unless it is already committed."""
        self.write_all({batch: rows})

    def write_all(
        self, batches: Mapping[int, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Write the uncommitted batches concurrently, then commit them in ascending order."""
        pending = sorted(set(batches) - set(self.batches()))
        writes = [
            partial(write_unmarked, batches[batch], self._folder(batch), partition_by)
            for batch in pending
        ]
        run_concurrently(self._spark, writes)
        for batch in pending:
            self._store.mark_complete(self._folder(batch))
            self._schema = self._schema or batches[batch].schema
            self._own_batches.add(batch)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (by default all committed ones), including the ``batch`` column."""
        batches = self.batches() if batches is None else batches
        reader = self._spark.read.option("basePath", self._path)
        if self._schema is not None:
            schema = StructType([*self._schema, StructField(BATCH_COLUMN, LongType())])
            if not batches:
                return self._spark.createDataFrame([], schema).limit(0)
            reader = reader.schema(schema)
        elif not batches:
            raise FileNotFoundError(f"Nothing has been stored in {self._path} yet")
        return reader.parquet(*[escape_glob(self._folder(batch)) for batch in batches])

    def discard_own_batches(self, before: int) -> None:
        """Delete batches older than ``before`` that this instance wrote. Batches from earlier runs are retained."""
        for batch in sorted(self._own_batches):
            if batch < before:
                self._store.remove(self._folder(batch))
                self._own_batches.remove(batch)

    def _folder(self, batch: int) -> str:
        return f"{self._path}/{BATCH_COLUMN}={batch}"


class KeyedTable:
    """A merge-on-read table that supports changes by key (``upsert``, ``update``) and overwrites (``replace``).

    An upsert writes only the changed rows, and reads merge them with the latest snapshot. A key may have
    several rows, which are replaced together.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.key = list(key)
        self._snapshots = BatchTable(spark, f"{path}/snapshots")
        self._changes = BatchTable(spark, f"{path}/changes")

    def exists(self) -> bool:
        return bool(self._snapshots.batches())

    def has_taken(self, batch: int) -> bool:
        return any(
            batch <= committed
            for table in (self._changes, self._snapshots)
            for committed in table.batches()
        )

    def read(self) -> DataFrame:
        """Return all current rows. Only the changes are shuffled, provided few keys have changed."""
        snapshot_batches, change_batches = self._current_batches()
        snapshot_df = self._snapshots.read(snapshot_batches).drop(BATCH_COLUMN)
        if not change_batches:
            return snapshot_df
        changes_df = self._changes.read(change_batches)
        return self._newest(changes_df).unionByName(
            snapshot_df.join(changes_df, self.key, "left_anti")
        )

    def lookup(self, keys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return current rows matching ``keys`` on the key or its subset ``by``, prefiltering before the shuffle."""
        by = list(by or self.key)
        snapshot_batches, change_batches = self._current_batches()
        versions = self._snapshots.read(snapshot_batches)
        if change_batches:
            versions = union_by_name([versions, self._changes.read(change_batches)])
        versions = bloom_prefilter(
            versions, keys, xxhash64(*[col(name).cast("string") for name in by])
        )
        return self._newest(versions.join(keys, by, "left_semi"))

    def upsert(self, batch: int, rows: DataFrame) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys. No-op if the batch was already applied."""
        self._change(batch, rows.withColumn(TOMBSTONE_COLUMN, lit(False)))

    def update(self, batch: int, before: DataFrame, after: DataFrame) -> None:
        """Apply the diff between the stored rows ``before`` and the new rows ``after``. Requires one row per key.

        Only inserted and modified rows are written, plus a tombstone for each deleted key.
        """
        row = struct(*after.columns)
        joined = after.withColumn("_after", row).join(
            before.select(*self.key, row.alias("_before")), self.key, "full"
        )
        changes_df = joined.filter("_after IS DISTINCT FROM _before")
        self._change(
            batch,
            changes_df.select(*after.columns, isnull("_after").alias(TOMBSTONE_COLUMN)),
        )

    def replace(self, batch: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. No-op if the batch was already applied."""
        if self.has_taken(batch):
            return
        previous_snapshot, _ = self._current_batches()
        self._snapshots.write(batch, rows)
        # Retain the previous version for reads that are still in progress.
        for table in (self._changes, self._snapshots):
            table.discard_own_batches(before=max(previous_snapshot, default=batch))

    def _change(self, batch: int, rows: DataFrame) -> None:
        if self.has_taken(batch):
            return
        snapshot_batches, change_batches = self._current_batches()
        if not snapshot_batches:
            self.replace(batch, _drop_tombstones(rows))
        elif len(change_batches) < MAX_CHANGE_BATCHES:
            self._changes.write(batch, rows)
        else:
            self.replace(
                batch,
                _drop_tombstones(rows).unionByName(
                    self.read().join(rows, self.key, "left_anti")
                ),
            )

    def _newest(self, versions: DataFrame) -> DataFrame:
        is_latest = col(BATCH_COLUMN) == F.max(BATCH_COLUMN).over(
            Window.partitionBy(*self.key)
        )
        return _drop_tombstones(
            versions.withColumn("_newest", is_latest)
            .filter("_newest")
            .drop("_newest", BATCH_COLUMN)
        )

    def _current_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes committed after it."""
        snapshot = self._snapshots.batches()[-1:]
        return snapshot, [
            batch
            for batch in self._changes.batches()
            if snapshot and batch > snapshot[0]
        ]


def write_unmarked(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite all of ``folder`` with ``rows``. The caller is responsible for writing the ``_SUCCESS`` marker."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    rows.write.options(**options).parquet(
        folder,
        "overwrite",
        partitionBy=list(partition_by),
        compression=HIGH_COMPRESSION_CODEC,
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    """Drop tombstone rows and the tombstone column, if present. Snapshots contain no tombstones."""
    return (
        rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)
        if TOMBSTONE_COLUMN in rows.columns
        else rows
    )
