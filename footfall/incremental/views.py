"""Materialized views that are updated incrementally from event batches, without reprocessing older events.

Per-user tables are updated only for the users in a batch, and global aggregates are then derived from those tables.
When a view has several tables, each is computed from tables to which the batch has been applied either fully or not
at all, and the last table written records whether the batch is committed. A batch can therefore be retried safely
after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, coalesce, col, explode, expr, lit, when

from footfall.frames import union_by_name
from footfall.functions.timestamps import format_month, month_start
from footfall.incremental.tables import KeyedTable
from footfall.operators.cluster_model import ClusterModel, assign
from footfall.operators.cohorts import compute_retention_rates
from footfall.operators.fraud import (
    DEFAULT_THRESHOLDS,
    FraudThresholds,
    add_indicators,
    violates_any_rule,
    flag_users,
    fraud_measures,
    compute_price_threshold,
    price_moments,
)
from footfall.operators.funnels import (
    PURCHASE_FUNNEL,
    funnel_from_counts,
    has_reached_step,
    step_measures,
)
from footfall.operators.measures import (
    Measure,
    Measures,
    count_measure,
    first_time,
    merge_aggregates,
    aggregate_measures,
)
from footfall.operators.outliers import merge_moments
from footfall.operators.rfm import (
    RFM_METRICS,
    compute_rfm_from_totals,
    build_rfm_measures,
)
from footfall.operators.sessions import (
    DEFAULT_GAP,
    merge_partial_sessions,
    build_partial_sessions,
)
from footfall.operators.volume import (
    count_events_by_bucket,
    gap_free,
    add_rolling_bands,
)
from footfall.workspace import scratch_table

# Users whose maximum price exceeds this fraction of the threshold are stored as candidates, in case it drops.
PRICE_FLOOR_RATIO = 0.9


class MaterializedView:
    """Base class for views. ``table`` holds the result and is the last table written for each batch."""

    table: KeyedTable

    def has_taken(self, batch: int) -> bool:
        return self.table.has_taken(batch)

    def read(self) -> DataFrame:
        return self.table.read()


class UserRfmView(MaterializedView):
    """Per-user RFM. Recency is computed at read time, so it stays current even for users with no new events."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/user_rfm", ["user_id"])

    def take(self, batch: int, events: DataFrame) -> None:
        initial_count = count_measure(lit(not self.table.exists()))
        measures = {
            "first_seen": first_time(),
            **build_rfm_measures(events.columns),
            "initial_events": initial_count,
        }
        _merge_totals(self.table, batch, events, measures)

    def read(self) -> DataFrame:
        """Return per-user RFM with a ``status`` relative to the first batch: new, updated or unchanged."""
        status = "CASE initial_events WHEN 0 THEN 'new' WHEN frequency THEN 'unchanged' ELSE 'updated' END AS status"
        return compute_rfm_from_totals(self.table.read()).selectExpr(
            "user_id", "first_seen", "last_seen", *RFM_METRICS, status
        )


class ClusterView(UserRfmView):
    """Cluster assignments from a fixed model, computed at read time because every user's recency changes over time."""

    def __init__(self, spark: SparkSession, folder: str, model: ClusterModel):
        super().__init__(spark, f"{folder}/user_clusters")
        self._model = model

    def read(self) -> DataFrame:
        return assign(super().read(), self._model).select(
            "user_id", *RFM_METRICS, "cluster"
        )


class SessionView(MaterializedView):
    """User sessions. Late events can extend, merge or precede sessions, which renumbers the user's later sessions.

    A batch writes only the sessions it inserts, updates or deletes, regardless of how much history their users have.
    ``earlier_sessions`` is the number of sessions from the first batch that a session contains.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = DEFAULT_GAP):
        self.table = KeyedTable(
            spark, f"{folder}/sessions_by_id", ["user_id", "session_id"]
        )
        self._gap = gap

    def take(self, batch: int, events: DataFrame) -> None:
        measures = {"earlier_sessions": Measure(lit(0), F.sum)}
        partial_sessions = build_partial_sessions(events, self._gap, measures)
        if self.table.exists():
            existing = self.table.lookup(partial_sessions, by=["user_id"])
            self.table.update(
                batch,
                existing,
                merge_partial_sessions(
                    union_by_name([existing, partial_sessions]), self._gap, measures
                ),
            )
        else:
            sessions = merge_partial_sessions(partial_sessions, self._gap)
            self.table.replace(
                batch, sessions.withColumn("earlier_sessions", lit(1).cast("bigint"))
            )


class RetentionView(MaterializedView):
    """Cohorts and the retention matrix. Affected users are subtracted from their old cells and added to their new ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/user_cohorts", ["user_id"])
        self._cells = KeyedTable(spark, f"{folder}/retention_cells")

    def take(self, batch: int, events: DataFrame) -> None:
        user_months = aggregate_measures(
            events,
            ["user_id", month_start("timestamp").alias("month")],
            {"cohort_date": first_time()},
        )
        user_months = user_months.withColumn("known", lit(False))
        if self.table.exists():
            existing = self.table.lookup(user_months).selectExpr(
                "*", "explode(months) AS month", "true AS known"
            )
            user_months = user_months.unionByName(existing.select(user_months.columns))
        affected_users = user_months.groupBy("user_id").agg(
            F.min("cohort_date").alias("cohort_date"),
            format_month(F.min("cohort_date")).alias("cohort_period"),
            expr("sort_array(collect_set(month)) AS months"),
            expr("collect_set(month) FILTER (WHERE known) AS former_months"),
        )
        with scratch_table(affected_users) as users:
            self._cells.replace(batch, self._moved_cells(users))
            self.table.upsert(batch, users.drop("former_months"))

    def read(self) -> DataFrame:
        """Return the retention rate of each cell. ``users_before`` is its user count as of the first batch."""
        return compute_retention_rates(self._cells.read())

    def _moved_cells(self, users: DataFrame) -> DataFrame:
        increments, decrements = (
            users.selectExpr(
                f"array_min({months_col}) AS cohort_month",
                f"explode({months_col}) AS month",
                f"{sign} AS users",
            )
            for months_col, sign in [("months", 1), ("former_months", -1)]
        )
        if self.table.exists():
            partial_counts = union_by_name([self._cells.read(), increments, decrements])
        else:
            partial_counts = increments.withColumn("users_before", col("users"))
        cells = partial_counts.groupBy("cohort_month", "month").agg(
            expr("coalesce(sum(users_before), 0) AS users_before"),
            expr("sum(users) AS users"),
        )
        return cells.filter("users_before > 0 OR users > 0")


class FunnelView(MaterializedView):
    """Funnel counts, updated from users who reach new steps. Duplicate events have no effect, so no log is needed."""

    def __init__(
        self, spark: SparkSession, folder: str, steps: Sequence[str] = PURCHASE_FUNNEL
    ):
        self.table = KeyedTable(spark, f"{folder}/user_steps", ["user_id"])
        self._funnel = KeyedTable(spark, f"{folder}/funnel")
        self._steps = steps

    def take(self, batch: int, events: DataFrame) -> None:
        funnel_events = events.filter(col("event_type").isin(*self._steps))
        user_steps = aggregate_measures(
            funnel_events, ["user_id"], step_measures(self._steps)
        ).withColumn("former_steps", lit(0))
        if self.table.exists():
            user_steps = user_steps.unionByName(
                self.table.lookup(user_steps).withColumn(
                    "former_steps", col("steps_done")
                )
            )
        affected_users = user_steps.groupBy("user_id").agg(
            *[bit_or(name).alias(name) for name in ("steps_done", "former_steps")]
        )
        with scratch_table(
            affected_users.filter("steps_done != former_steps")
        ) as users:
            self._funnel.replace(batch, self._advanced_funnel(users))
            self.table.upsert(batch, users.drop("former_steps"))

    def read(self) -> DataFrame:
        return self._funnel.read()

    def _advanced_funnel(self, users: DataFrame) -> DataFrame:
        step_numbers = range(1, len(self._steps) + 1)
        newly_reached = array(
            *[
                when(has_reached_step(n) & ~has_reached_step(n, "former_steps"), n)
                for n in step_numbers
            ]
        )
        partial_counts = users.select(
            explode(newly_reached).alias("step_number"), lit(1).alias("users")
        )
        if self.table.exists():
            partial_counts = union_by_name([self._funnel.read(), partial_counts])
        counts = array(
            *[
                expr(f"coalesce(sum(users) FILTER (WHERE step_number = {n}), 0)")
                for n in step_numbers
            ]
        )
        return funnel_from_counts(
            partial_counts.agg(counts.alias("counts")), self._steps
        )


class VolumeView(MaterializedView):
    """Event counts and alert flags per time bucket. Late events update past buckets and the flags that follow them."""

    def __init__(
        self, spark: SparkSession, folder: str, grain: str | timedelta = "hour"
    ):
        self.table = KeyedTable(spark, f"{folder}/volume")
        self._grain = grain

    def take(self, batch: int, events: DataFrame) -> None:
        counts = count_events_by_bucket(events, self._grain)
        if self.table.exists():
            counts = counts.unionByName(self.table.read().select(counts.columns))
        self.table.replace(
            batch,
            add_rolling_bands(
                gap_free(counts, self._grain), self._grain, include_current=False
            ),
        )


class FraudView(MaterializedView):
    """Users flagged for fraud. Every batch shifts the price threshold, so candidates just below it are stored too.

    A batch updates only its own users, unless the threshold drops below the stored ``floor`` and forces a rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: FraudThresholds = DEFAULT_THRESHOLDS,
    ):
        self.table = KeyedTable(spark, f"{folder}/suspicious_users", ["user_id"])
        self._totals = KeyedTable(spark, f"{folder}/fraud_totals", ["user_id"])
        self._prices = KeyedTable(spark, f"{folder}/price_moments")
        self._limits = thresholds

    def take(self, batch: int, events: DataFrame) -> None:
        _merge_totals(self._totals, batch, events, fraud_measures(events.columns))
        self._prices.replace(batch, self._pooled_prices(events))
        floor, floor_lowered = self._prices.read().select("floor", "lowered").first()
        if floor_lowered:
            self.table.replace(
                batch,
                self._totals.read().filter(violates_any_rule(floor, self._limits)),
            )
        else:
            users = events.select("user_id").distinct()
            existing_candidates = self.table.lookup(users).select(
                "user_id", lit(True).alias("listed")
            )
            affected_users = self._totals.lookup(users).join(
                existing_candidates, "user_id", "left"
            )
            self.table.upsert(
                batch,
                affected_users.filter(
                    col("listed") | violates_any_rule(floor, self._limits)
                ).drop("listed"),
            )

    def read(self) -> DataFrame:
        return flag_users(
            add_indicators(self.table.read(), self._prices.read(), self._limits),
            self._limits,
        )

    def _pooled_prices(self, events: DataFrame) -> DataFrame:
        moments = price_moments(events)
        floor = lit(None).cast("double")
        if self._prices.exists():
            moments = merge_moments(
                self._prices.read().select(moments.columns), moments
            )
            floor = lit(self._prices.read().first().floor).cast("double")
        threshold = compute_price_threshold(self._limits)
        floor_lowered = coalesce(threshold < floor, lit(True))
        return moments.withColumns(
            {
                "floor": when(floor_lowered, threshold * PRICE_FLOOR_RATIO).otherwise(
                    floor
                ),
                "lowered": floor_lowered,
            }
        )


def _merge_totals(
    table: KeyedTable, batch: int, events: DataFrame, measures: Measures
) -> None:
    """Merge a batch's totals into the stored totals for the same keys."""
    totals = aggregate_measures(events, table.key, measures)
    if table.exists():
        totals = merge_aggregates(
            table.lookup(totals).unionByName(totals), table.key, measures
        )
    table.upsert(batch, totals)
