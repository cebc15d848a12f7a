"""RFM (recency, frequency, monetary) scoring and customer segmentation jobs."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from footfall.functions.timestamps import timestamp_literal
from footfall.incremental.snapshots import RfmSnapshots
from footfall.operators import rfm
from footfall.operators.cleaning import drop_invalid
from footfall.operators.funnels import step_counts, step_measures
from footfall.operators.measures import merge_aggregates, aggregate_measures
from footfall.plans.inputs import (
    load_clean_checkout_events,
    load_clean_shop_events,
    load_shop_rfm,
)
from footfall.reporting import log_summary, write_report
from footfall.session import run_concurrently
from footfall.sources.tables import read_distinct_app_events, read_order_events
from footfall.workspace import materialize, new_scratch_path

YEAR_END = datetime(2025, 1, 1)
MID_YEAR = datetime(2024, 7, 1)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (sum of prices) for each shop user."""
    return rfm.user_rfm(load_clean_shop_events(spark, data_dir, "price"))


def rfm_revenue_at_date(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Compute recency relative to ``as_of``, frequency and revenue for each checkout user."""
    return rfm.user_rfm(load_clean_checkout_events(spark, data_dir, "revenue"), as_of)


def rfm_quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-5 RFM scores from the order history. Orders have a unique key, so no deduplication is needed."""
    return rfm.add_scores(
        materialize(rfm.user_rfm(drop_invalid(read_order_events(spark, data_dir))))
    )


def rfm_purchase_count_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores for app buyers, using purchase count as the monetary value.

    ``r_score_consistent`` gives recent users high scores even when ties force a fallback to rank-based scoring.
    """
    buyers = materialize(
        rfm.user_rfm(drop_invalid(read_distinct_app_events(spark, data_dir)))
    )
    scales = rfm.fit_score_scales(buyers)
    consistent_score = rfm.recency_score(scales["recency"], consistent=True)
    return (
        rfm.add_scores(buyers, scales)
        .drop("rfm_score")
        .withColumn("r_score_consistent", consistent_score)
    )


def rfm_segments_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each user's RFM metrics, scores and segment and write them as the ``rfm_segments`` report."""
    return publish_segments(load_shop_rfm(spark, data_dir), output_dir)


def publish_segments(users: DataFrame, output_dir: str | None) -> DataFrame:
    """Segment a materialized RFM table, write the report and log the segment sizes."""
    segmented = _score_and_segment(users)
    write_report(segmented, "rfm_segments", output_dir)
    log_summary("Users per segment", rfm.count_users_by_segment(segmented))
    return segmented


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per segment, largest first."""
    return rfm.count_users_by_segment(
        _score_and_segment(load_shop_rfm(spark, data_dir))
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count and mean RFM metrics for each segment."""
    return rfm.describe_segments(_score_and_segment(load_shop_rfm(spark, data_dir)))


def funnel_by_rfm_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each purchase funnel step, grouped by RFM segment."""
    events = load_clean_shop_events(spark, data_dir, "event_type", "price")
    users = materialize(rfm.user_rfm(events, measures=step_measures()))
    return (
        _score_and_segment(users)
        .groupBy("segment")
        .agg(count("*").alias("users"), *step_counts("users"))
    )


def segment_migration(
    spark: SparkSession, data_dir: str, split_at: datetime = MID_YEAR
) -> DataFrame:
    """Count users per segment transition from ``split_at`` to the end of the data. New users start in ``none``."""
    events = load_clean_shop_events(spark, data_dir, "price")
    is_before_split = (col("timestamp") < timestamp_literal(split_at)).alias("early")
    measures = rfm.build_rfm_measures(events.columns)
    period_totals = materialize(
        aggregate_measures(events, ["user_id", is_before_split], measures)
    )

    def assign_segments(totals: DataFrame, output_column: str) -> DataFrame:
        return _score_and_segment(
            materialize(rfm.compute_rfm_from_totals(totals))
        ).select("user_id", col("segment").alias(output_column))

    before, after = run_concurrently(
        spark,
        [
            partial(assign_segments, period_totals.filter("early"), "segment_before"),
            partial(
                assign_segments,
                merge_aggregates(period_totals, ["user_id"], measures),
                "segment_after",
            ),
        ],
    )
    transitions = after.join(before, "user_id", "left").fillna(
        "none", ["segment_before"]
    )
    return transitions.groupBy("segment_before", "segment_after").agg(
        count("*").alias("users")
    )


def rfm_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    redo: tuple[date, ...] = (),
) -> DataFrame:
    """Backfill the month-end RFM snapshots stored at ``path`` and return the full history."""
    snapshots = RfmSnapshots(spark, path or new_scratch_path(spark, "rfm-snapshots"))
    snapshots.backfill(load_clean_shop_events(spark, data_dir, "price"), redo)
    return snapshots.read()


def _score_and_segment(users: DataFrame) -> DataFrame:
    return rfm.add_segment(rfm.add_scores(users))
