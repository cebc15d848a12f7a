"""The persistent log of cleaned events, from which all other stored tables are derived.

Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. The log itself serves
as that state. Each event is stored with its fingerprint, and new batches are checked against only those two narrow
columns, within the time ranges the batch covers.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import LongType, StructField, StructType

from footfall.frames import bloom_prefilter, union_by_name
from footfall.functions.columns import fingerprint_columns, named
from footfall.functions.timestamps import month_start, timestamp_literal
from footfall.incremental.monthly_table import (
    MONTH_COLUMN,
    TARGET_FILE_BYTES,
    MonthlyTable,
)
from footfall.incremental.tables import BATCH_COLUMN
from footfall.operators.cleaning import drop_invalid, drop_duplicates_by_hash
from footfall.sources.schema import nan_to_null, require_columns
from footfall.workspace import HIGH_COMPRESSION_CODEC, scratch_table

FINGERPRINT_COLUMNS = ("_event_0", "_event_1")
MAX_LOOSE_BATCHES = 16


class View(Protocol):
    """A materialized view derived from the event log."""

    def has_taken(self, batch: int) -> bool:
        """Return whether the batch has been fully applied to the view."""

    def take(self, batch: int, events: DataFrame) -> None:
        """Apply a batch of new events. Must be safe to retry after a partial failure."""


class EventLog:
    """A deduplicated log that stores each valid event in ``table`` under the first batch that contained it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._schema = schema
        fingerprint_fields = [
            StructField(name, LongType()) for name in FINGERPRINT_COLUMNS
        ]
        self.table = MonthlyTable(
            spark, path, StructType([*schema, *fingerprint_fields])
        )

    def read(self) -> DataFrame:
        """Return all events with their ``batch`` column."""
        return self.table.read().drop(MONTH_COLUMN, *FINGERPRINT_COLUMNS)

    def fingerprinted(self, events: DataFrame, source: str) -> DataFrame:
        """Cast events to the log's schema, drop invalid rows, replace NaN with null and add ``FINGERPRINT_COLUMNS``."""
        require_columns(events, self._schema.names, source)
        typed_df = events.select(
            [named(field.name).cast(field.dataType) for field in self._schema]
        )
        return nan_to_null(drop_invalid(typed_df)).withColumns(
            fingerprint_columns(self._schema.names, "_event")
        )

    def append(self, batch_dfs: Mapping[int, DataFrame]) -> None:
        """Append each batch's new, valid events in batch id order, skipping batches that are already committed.

        Multiple pending batches are deduplicated against the log together, in a single scan.
        """
        committed = self.table.batches()
        pending = sorted(set(batch_dfs) - set(committed))
        if not pending:
            return
        if committed and pending[0] < committed[-1]:
            raise ValueError(
                f"Batch {pending[0]} comes too late: the log already holds batch {committed[-1]}"
            )

        fingerprint_exprs = fingerprint_columns(self._schema.names, "_event")
        if not committed and len(pending) == 1:
            # The first batch is often a full historical load, and only needs deduplicating within itself.
            events = self.fingerprinted(
                batch_dfs[pending[0]], f"Batch {pending[0]}"
            ).drop(*FINGERPRINT_COLUMNS)
            self.table.write_all(
                {pending[0]: drop_duplicates_by_hash(events)}, fingerprint_exprs
            )
            return

        incoming_df = union_by_name(
            self.fingerprinted(batch_dfs[batch], f"Batch {batch}").withColumn(
                BATCH_COLUMN, lit(batch).cast("bigint")
            )
            for batch in pending
        )
        events = incoming_df.groupBy(*map(named, self._schema.names)).agg(
            F.min(BATCH_COLUMN).alias(BATCH_COLUMN)
        )
        with ExitStack() as scratch_tables:
            if committed:
                events = self.unseen(
                    scratch_tables.enter_context(
                        scratch_table(events, HIGH_COMPRESSION_CODEC)
                    ).withColumns(fingerprint_exprs)
                )
            if len(pending) > 1:
                sorted_df = events.drop(*FINGERPRINT_COLUMNS).sortWithinPartitions(
                    BATCH_COLUMN, "timestamp"
                )
                events = scratch_tables.enter_context(
                    scratch_table(sorted_df, HIGH_COMPRESSION_CODEC)
                )
            self.table.write_all(
                {
                    batch: events.filter(col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN)
                    for batch in pending
                },
                fingerprint_exprs,
            )

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the ``fingerprinted`` events that are not yet in the log.

        Stored fingerprints are prefiltered map-side with a Bloom filter of the incoming ones, so shuffle volume
        scales with the size of the batch rather than the log.
        """
        by_month = events.groupBy(month_start("timestamp"))
        time_ranges = by_month.agg(
            F.min("timestamp"), F.max("timestamp"), count("*")
        ).collect()
        if not time_ranges:
            return events
        range_predicates = [
            (col(MONTH_COLUMN) == month)
            & col("timestamp").between(
                timestamp_literal(min_ts), timestamp_literal(max_ts)
            )
            for month, min_ts, max_ts, _ in time_ranges
        ]
        existing_df = (
            self.table.read()
            .filter(reduce(or_, range_predicates))
            .select(*FINGERPRINT_COLUMNS)
        )
        candidates_df = bloom_prefilter(
            existing_df, events, col(FINGERPRINT_COLUMNS[0])
        )
        return events.join(
            candidates_df, list(FINGERPRINT_COLUMNS), "left_anti"
        ).select(*map(named, events.columns))

    def feed(self, view: View) -> None:
        """Refresh ``view`` by applying its pending batches in order."""
        pending = []
        for batch in reversed(self.table.batches()):
            if view.has_taken(batch):
                break
            pending.append(batch)
        for batch in reversed(pending):
            view.take(
                batch,
                self.table.read_batch(batch).drop(
                    MONTH_COLUMN, BATCH_COLUMN, *FINGERPRINT_COLUMNS
                ),
            )

    def tidy(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the log if it has at least ``MAX_LOOSE_BATCHES`` uncompacted batches."""
        if len(self.table.loose_batches()) >= MAX_LOOSE_BATCHES:
            self.table.compact(target_file_bytes)
