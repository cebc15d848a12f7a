"""Jobs that approximate metrics for event logs too large to aggregate exactly in reasonable time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import estimates
from footfall.operators.rfm import RFM_METRICS, user_rfm
from footfall.plans.inputs import load_clean_shop_events, load_valid_shop_events

QUINTILE_PERCENTILES = (20, 40, 60, 80)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and total distinct users, with an error of about 1%."""
    return estimates.estimate_active_users(load_valid_shop_events(spark, data_dir))


def approx_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cohort retention from a per-user bitmask of active months, including periods with no activity."""
    return estimates.estimate_retention(load_valid_shop_events(spark, data_dir))


def approx_rfm_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quintile boundaries of each RFM metric, within a rank error of 0.05%."""
    return estimates.estimate_percentiles(
        user_rfm(load_clean_shop_events(spark, data_dir, "price")),
        RFM_METRICS,
        QUINTILE_PERCENTILES,
    )


def approx_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's purchase funnel, with an error of about 0.5% of its user count."""
    events = load_valid_shop_events(spark, data_dir).filter("category_id IS NOT NULL")
    return estimates.estimate_funnels(events, ["category_id"])
