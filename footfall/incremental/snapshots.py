"""Persistent month-end snapshots of each user's RFM metrics."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.functions.timestamps import month_sequence
from footfall.incremental.tables import write_unmarked
from footfall.operators.rfm import (
    RFM_METRICS,
    compute_monthly_running_totals,
    compute_rfm_from_totals,
)
from footfall.session import run_concurrently
from footfall.sources.files import Store, escape_glob
from footfall.workspace import materialize

SNAPSHOT_SCHEMA = "snapshot_date date, user_id bigint, recency bigint, frequency bigint, monetary double"


class RfmSnapshots:
    """A Parquet table partitioned by ``snapshot_date``, the first day of the month after the events it covers.

    Each partition is written by a separate job, so it can be read, lost or replaced without affecting the others.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._store = Store(spark, path)

    def dates(self) -> list[date]:
        """Return the dates of all complete snapshots in ascending order."""
        return sorted(
            map(
                date.fromisoformat,
                self._store.complete_partitions(self._path, "snapshot_date"),
            )
        )

    def backfill(self, events: DataFrame, redo: tuple[date, ...] = ()) -> list[date]:
        """Write missing or stale snapshots, plus those listed in ``redo``. Returns the dates written.

        A snapshot is stale if its event count differs from the current number of events before its date, for example
        because it was taken mid-month or late events have since arrived.
        """
        running_totals_df = materialize(compute_monthly_running_totals(events))
        deltas_df = running_totals_df.selectExpr(
            "stack(2, valid_from, frequency, valid_until, -frequency) AS (day, events)"
        )
        deltas_by_date = dict(
            deltas_df.filter("day IS NOT NULL").groupBy("day").sum("events").collect()
        )
        if not deltas_by_date:
            return []
        snapshot_dates = (
            self._spark.range(1)
            .select(month_sequence(lit(min(deltas_by_date)), lit(max(deltas_by_date))))
            .first()[0]
        )
        stored_counts = (
            dict(self.read().groupBy("snapshot_date").sum("frequency").collect())
            if self.dates()
            else {}
        )
        expected_counts = accumulate(
            deltas_by_date.get(day, 0) for day in snapshot_dates
        )
        stale_dates = [
            day
            for day, expected in zip(snapshot_dates, expected_counts)
            if day in redo or stored_counts.get(day) != expected
        ]
        run_concurrently(
            self._spark,
            [partial(self._write, running_totals_df, day) for day in stale_dates],
        )
        return stale_dates

    def read(self) -> DataFrame:
        """Return all complete snapshots."""
        partition_dirs = [escape_glob(self._folder(day)) for day in self.dates()]
        if not partition_dirs:
            return self._spark.createDataFrame([], SNAPSHOT_SCHEMA)
        snapshots_df = self._spark.read.option("basePath", self._path).parquet(
            *partition_dirs
        )
        return snapshots_df.select(
            col("snapshot_date").cast("date"), "user_id", *RFM_METRICS
        )

    def _write(self, running_totals_df: DataFrame, day: date) -> None:
        as_of_df = running_totals_df.filter(
            f"valid_from <= DATE '{day}' AND (valid_until IS NULL OR valid_until > DATE '{day}')"
        )
        rfm_df = compute_rfm_from_totals(as_of_df, as_of=datetime.combine(day, time()))
        write_unmarked(rfm_df.select("user_id", *RFM_METRICS), self._folder(day))
        self._store.mark_complete(self._folder(day))

    def _folder(self, day: date) -> str:
        return f"{self._path}/snapshot_date={day}"
