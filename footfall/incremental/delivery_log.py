"""An event log bootstrapped from historical data that ingests dated deliveries, even if out of order or revised."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, least, lit, when
from pyspark.sql.types import StructType

from footfall.frames import create_literal_df
from footfall.functions.columns import row_hash
from footfall.incremental.event_log import FINGERPRINT_COLUMNS, EventLog
from footfall.incremental.monthly_table import MONTH_COLUMN
from footfall.incremental.tables import BATCH_COLUMN, BatchTable
from footfall.sources.schema import require_columns

HISTORY_BATCH = 0

ARRIVAL_SCHEMA = "arrival bigint, delivered_on date, digest string"
BACKDATED_SCHEMA = ", ".join(
    [*[f"{name} bigint" for name in FINGERPRINT_COLUMNS], "delivered_on date"]
)


class DeliveryLog:
    """Ingests deliveries as batches numbered in arrival order, recording each one's date and checksum in a ledger.

    A delivery is merged again whenever its checksum changes. Everything derived from the log uses the history as its
    baseline, so when the history grows, the log is rebuilt in a new ``folder``.
    """

    def __init__(self, history_df: DataFrame, store_dir: str):
        spark = history_df.sparkSession
        self.folder = f"{store_dir}/history_of_{history_df.count()}_rows"
        self.events = EventLog(spark, f"{self.folder}/events", history_df.schema)
        self._history = history_df
        self._ledger = BatchTable(
            spark, f"{self.folder}/arrivals", StructType.fromDDL(ARRIVAL_SCHEMA)
        )
        self._backdated = BatchTable(
            spark, f"{self.folder}/backdated", StructType.fromDDL(BACKDATED_SCHEMA)
        )

    def merge(self, deliveries_df: DataFrame) -> None:
        """Ingest the history, then any new or changed deliveries in ``delivered_on`` order."""
        require_columns(
            deliveries_df, ["delivered_on", *self._history.columns], "The deliveries"
        )
        self.events.append({HISTORY_BATCH: self._history})
        batch_dates = self._register(deliveries_df)
        committed = set(self.events.table.batches())
        pending = {
            batch: deliveries_df.filter(col("delivered_on") == batch_dates[batch])
            for batch in batch_dates.keys() - committed
        }
        for (batch, delivery_date), latest_date in zip(
            batch_dates.items(), accumulate(batch_dates.values(), max)
        ):
            # Events in a late-arriving delivery may already be stored under a later delivery date.
            if batch in pending and delivery_date < latest_date:
                fingerprints_df = self.events.fingerprinted(
                    pending[batch], f"The delivery of {delivery_date}"
                ).select(*FINGERPRINT_COLUMNS)
                self._backdated.write(
                    batch,
                    fingerprints_df.distinct().withColumn(
                        "delivered_on", lit(delivery_date)
                    ),
                )
        self.events.append(pending)

    def read(self) -> DataFrame:
        """Return all events with their earliest delivery date as ``first_delivered_on`` (null for historical events)."""
        batch_dates_df = (
            self._ledger.read()
            .select("arrival", "delivered_on")
            .toDF(BATCH_COLUMN, "first_delivered_on")
        )
        events = self.events.table.read().join(
            broadcast(batch_dates_df), BATCH_COLUMN, "left"
        )
        if self._backdated.batches():
            backdated_df = (
                self._backdated.read()
                .groupBy(*FINGERPRINT_COLUMNS)
                .agg(F.min("delivered_on").alias("_earlier"))
            )
            earliest_date = when(
                col(BATCH_COLUMN) != HISTORY_BATCH,
                least("first_delivered_on", "_earlier"),
            )
            events = events.join(
                backdated_df, list(FINGERPRINT_COLUMNS), "left"
            ).withColumn("first_delivered_on", earliest_date)
        return events.drop(BATCH_COLUMN, MONTH_COLUMN, "_earlier", *FINGERPRINT_COLUMNS)

    def _register(self, deliveries_df: DataFrame) -> dict[int, date]:
        """Record each new or changed delivery in the ledger under a new batch id. Returns the dates of all batches."""
        hash_sum = F.sum(row_hash(self._history.columns).cast("decimal(28)"))
        checksums = (
            deliveries_df.groupBy("delivered_on")
            .agg(concat_ws(":", count("*"), hash_sum))
            .collect()
        )
        ledger_entries = sorted(self._ledger.read().drop(BATCH_COLUMN).collect())
        changed_deliveries = sorted(
            set(map(tuple, checksums)) - {entry[1:] for entry in ledger_entries}
        )
        new_entries = [
            (batch, *delivery)
            for batch, delivery in enumerate(
                changed_deliveries, len(ledger_entries) + 1
            )
        ]
        if new_entries:
            self._ledger.write(
                len(ledger_entries) + 1,
                create_literal_df(
                    deliveries_df.sparkSession, new_entries, ARRIVAL_SCHEMA
                ),
            )
        return {
            batch: delivery_date
            for batch, delivery_date, _ in ledger_entries + new_entries
        }
