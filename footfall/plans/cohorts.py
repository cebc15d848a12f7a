"""Jobs for monthly cohort retention and revenue analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cohorts
from footfall.plans.inputs import load_clean_checkout_events, load_valid_shop_events
from footfall.reporting import write_report
from footfall.sources.tables import read_table
from footfall.workspace import materialize

FIRST_YEAR_PERIODS = range(12)


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first event timestamp and cohort month."""
    return cohorts.first_event_cohorts(load_valid_shop_events(spark, data_dir))


def retention_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user retention by cohort and months since the cohort started."""
    return cohorts.retention(load_valid_shop_events(spark, data_dir))


def retention_matrix_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full cohort-by-month matrix as ``retention_matrix`` and return its first twelve months."""
    retention = materialize(retention_cells(spark, data_dir))
    write_report(
        cohorts.retention_matrix(retention).orderBy("cohort_period"),
        "retention_matrix",
        output_dir,
    )
    return cohorts.retention_matrix(retention, FIRST_YEAR_PERIODS)


def retention_by_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by registration month. Activity before that month has negative period numbers."""
    accounts = read_table(spark, data_dir, "registrations").withColumnRenamed(
        "registered_at", "cohort_date"
    )
    return cohorts.retention(load_valid_shop_events(spark, data_dir), accounts)


def cohort_best_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohorts with the highest and lowest month-1 retention."""
    return cohorts.best_and_worst_cohorts(retention_cells(spark, data_dir))


def average_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean retention across cohorts for each of the first six months."""
    return cohorts.mean_retention(retention_cells(spark, data_dir))


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled retention curves for the eight earliest cohorts, ready to plot."""
    return cohorts.earliest_cohort_curves(retention_cells(spark, data_dir))


def cohort_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user count, activity, session length and revenue for each cohort in the checkout log."""
    return cohorts.behavior_by_cohort(
        load_clean_checkout_events(spark, data_dir, "revenue")
    )


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and cumulative revenue per user for each checkout cohort."""
    return cohorts.revenue_curves(
        load_clean_checkout_events(spark, data_dir, "revenue")
    )
