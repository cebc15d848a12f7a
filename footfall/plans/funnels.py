"""Funnel analysis jobs for view-to-cart-to-purchase conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from footfall.functions.numbers import percent
from footfall.functions.timestamps import format_month
from footfall.operators import funnels
from footfall.operators.cohorts import first_event_cohorts
from footfall.operators.sessions import aggregate_sessions
from footfall.plans.inputs import load_valid_shop_events
from footfall.reporting import write_report
from footfall.sources.tables import read_table
from footfall.workspace import materialize


def funnel_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the purchase funnel with drop-off severity and write it as the ``funnel_analysis`` report."""
    report = materialize(
        funnels.add_severity(funnels.funnel(load_valid_shop_events(spark, data_dir)))
    )
    write_report(report, "funnel_analysis", output_dir)
    return report


def funnel_drop_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critical drop-off points of every funnel in ``funnel_specs``."""
    return funnels.find_drop_offs(funnels_from_specs(spark, data_dir))


def funnel_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase funnel for each brand."""
    return funnels.funnel_by_segment(load_valid_shop_events(spark, data_dir), "brand")


def category_drop_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critical drop-off points for each product category."""
    events = load_valid_shop_events(spark, data_dir).filter("category_id IS NOT NULL")
    by_category = funnels.funnel_by_segment(events, "category_id").withColumnRenamed(
        "segment", "category_id"
    )
    return funnels.find_drop_offs(by_category)


def funnels_from_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every analyst-defined funnel in ``funnel_specs``."""
    return funnels.compute_funnels(
        load_valid_shop_events(spark, data_dir),
        read_table(spark, data_dir, "funnel_specs"),
    )


def overall_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate from first to last step for every funnel in ``funnel_specs``."""
    return funnels.compute_overall_conversion(
        funnels_from_specs(spark, data_dir), ["funnel_name"]
    )


def conversion_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours from first view to last purchase for each buyer."""
    return funnels.compute_conversion_times(load_valid_shop_events(spark, data_dir))


def conversion_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for time to conversion across all buyers."""
    return funnels.summarize_conversion_times(conversion_time_per_user(spark, data_dir))


def session_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step, grouped by session start month."""
    sessions = aggregate_sessions(
        load_valid_shop_events(spark, data_dir), measures=funnels.step_measures()
    )
    monthly_counts = sessions.groupBy(format_month("session_start").alias("month")).agg(
        count("*").alias("sessions"), *funnels.step_counts("sessions")
    )
    return monthly_counts.withColumn(
        "conversion_rate", percent(col("purchase_sessions"), col("view_sessions"))
    )


def funnel_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase funnel for each monthly cohort."""
    users = first_event_cohorts(
        load_valid_shop_events(spark, data_dir), funnels.step_measures()
    )
    return funnels.funnel_from_totals(users, by=["cohort_period"])


def funnel_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user counts per step between the unordered funnel and the time-ordered funnel."""
    return funnels.compute_ordered_funnel(load_valid_shop_events(spark, data_dir))
