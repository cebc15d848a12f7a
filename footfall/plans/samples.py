"""Jobs that draw samples and test whether a sample is representative of the population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.activity import ACTIVITY_FEATURES, build_user_features
from footfall.operators.cleaning import clean
from footfall.operators.cluster_model import assign
from footfall.operators.rfm import RFM_METRICS
from footfall.operators.sampling import (
    sample_exact_rows,
    sample_by_stratum,
    sample_user_histories,
)
from footfall.operators.validation import (
    DRIFT_COLUMNS,
    KS_TEST_COLUMNS,
    compare_samples,
    ks_test,
    log_sample_comparison,
)
from footfall.plans.inputs import (
    BASELINE_MODEL,
    load_clean_shop_events,
    load_shop_rfm,
    load_valid_shop_events,
)
from footfall.sources.schema import restore_export_column_names
from footfall.sources.tables import read_delivered_events, read_table
from footfall.workspace import materialize


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """Sample exactly ``n`` random rows from the raw shop events."""
    return sample_exact_rows(read_table(spark, data_dir, "shop_events"), n)


def sample_users(spark: SparkSession, data_dir: str, n: int = 1_000) -> DataFrame:
    """Return all cleaned events for exactly ``n`` random users. Deduplication runs only on the sampled events."""
    return restore_export_column_names(
        clean(sample_user_histories(load_valid_shop_events(spark, data_dir), n))
    )


def sample_stratified(
    spark: SparkSession, data_dir: str, target_size: int = 1_000
) -> DataFrame:
    """Sample about ``target_size`` users, stratified proportionally by cluster, with at least one per cluster."""
    users = assign(load_shop_rfm(spark, data_dir), BASELINE_MODEL).drop("distance")
    sample = sample_by_stratum(users, "cluster", target_size)
    return sample.withColumnRenamed("stratum_size", "cluster_size")


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test of delivered against historical prices for each event type."""
    delivered = clean(
        read_delivered_events(spark, data_dir).drop("delivered_on"),
        keep=["event_type", "price"],
    )
    results = ks_test(
        load_clean_shop_events(spark, data_dir, "event_type", "price"),
        delivered,
        "price",
        by=["event_type"],
    )
    return results.withColumnsRenamed(
        {"full_size": "history_size", "sample_size": "delivery_size"}
    )


def sample_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each panel's mean and median RFM metrics from the full user population."""
    comparison = _compare_panel_samples(
        spark, data_dir, load_shop_rfm(spark, data_dir), RFM_METRICS
    )
    return comparison.select("panel_name", "metric", *DRIFT_COLUMNS)


def rfm_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each panel's RFM distributions are representative enough for clustering."""
    comparison = materialize(
        _compare_panel_samples(
            spark, data_dir, load_shop_rfm(spark, data_dir), RFM_METRICS
        )
    )
    log_sample_comparison(comparison, "Panel", ["panel_name"])
    size_columns = ["sample_size", "full_size", "sample_rate_pct"]
    return comparison.select(
        "panel_name",
        "metric",
        *size_columns,
        *KS_TEST_COLUMNS,
        "verdict",
        "all_representative",
    )


def activity_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each panel with active members is representative enough for anomaly detection."""
    users = materialize(build_user_features(load_clean_shop_events(spark, data_dir)))
    comparison = _compare_panel_samples(
        spark, data_dir, users, ACTIVITY_FEATURES
    ).filter("sample_size > 0")
    return comparison.selectExpr(
        "panel_name",
        "metric AS feature",
        "sample_size",
        "full_size",
        *KS_TEST_COLUMNS,
        "verdict",
    )


def _compare_panel_samples(
    spark: SparkSession, data_dir: str, users: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    members = read_table(spark, data_dir, "panel_members").filter(
        "panel_name IS NOT NULL"
    )
    # Left join to keep every panel in the report. Members without events get null metrics, which the statistics ignore.
    panels = (
        members.select("panel_name", "user_id")
        .distinct()
        .join(users, "user_id", "left")
    )
    return compare_samples(users, panels, metrics, ["panel_name"])
