"""Anomaly detection jobs for users, prices and revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.activity import (
    ACTIVITY_FEATURES,
    SPENDING_FEATURES,
    build_user_features,
)
from footfall.operators.cleaning import clean
from footfall.operators.forest import ForestResult, run_isolation_forest
from footfall.operators.fraud import (
    order_by_risk,
    suspicious_users,
    compute_user_indicators,
)
from footfall.operators.outliers import compute_moments, outliers
from footfall.plans.inputs import load_clean_shop_events
from footfall.reporting import log_summary, write_report
from footfall.sources.schema import restore_export_column_names
from footfall.sources.tables import checkout_events, shop_events
from footfall.workspace import materialize

ACTIVITY_CONTAMINATION = 0.05
SPEND_CONTAMINATION = 0.1

ANOMALY_COLUMNS = ("anomaly_type", "deviation")


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event, session and spending features for each user."""
    return build_user_features(load_clean_shop_events(spark, data_dir, "price"))


def fraud_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud indicators for every user, flagged or not, for tuning the rule thresholds."""
    return compute_user_indicators(
        load_clean_shop_events(spark, data_dir, "event_type", "price")
    )


def suspicious_users_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return users who trigger a fraud rule and write them to ``suspicious_users``, highest risk first."""
    flagged_users = materialize(
        suspicious_users(load_clean_shop_events(spark, data_dir, "event_type", "price"))
    )
    write_report(order_by_risk(flagged_users), "suspicious_users", output_dir)
    return flagged_users


def price_anomalies_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find events priced over three standard deviations from the mean and write the full rows to ``price_anomalies``."""
    anomalies = materialize(
        _find_deduplicated_outliers(shop_events(spark, data_dir), "price").drop(
            "group_mean"
        )
    )
    write_report(anomalies, "price_anomalies", output_dir)
    return anomalies.select(
        "user_id", "event_time", "event_type", "product_id", "price", *ANOMALY_COLUMNS
    )


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large payments and refunds."""
    anomalies = _find_deduplicated_outliers(checkout_events(spark, data_dir), "revenue")
    return anomalies.select(
        "user_id", "event_time", "event_type", "product_id", "revenue", *ANOMALY_COLUMNS
    )


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category."""
    events = shop_events(spark, data_dir).filter("category_id IS NOT NULL")
    anomalies = _find_deduplicated_outliers(
        events, "price", by=["category_id"]
    ).withColumnRenamed("group_mean", "category_mean")
    return anomalies.select(
        "category_id",
        "user_id",
        "event_time",
        "product_id",
        "price",
        "category_mean",
        *ANOMALY_COLUMNS,
    )


def fit_activity_forest(features: DataFrame) -> ForestResult:
    """Fit an isolation forest on materialized activity features, flagging the most anomalous 5% of users."""
    return run_isolation_forest(
        features.select("user_id", *ACTIVITY_FEATURES),
        ACTIVITY_FEATURES,
        ACTIVITY_CONTAMINATION,
    )


def write_forest_report(forest: ForestResult, output_dir: str | None) -> DataFrame:
    """Write the isolation forest's outliers, most anomalous first, and log its metrics."""
    write_report(
        forest.outliers().orderBy("anomaly_score", "user_id"),
        "anomalies_isolation_forest",
        output_dir,
    )
    log_summary("Isolation forest", forest.metrics())
    return forest.outliers()


def forest_anomalies_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the users with the most anomalous activity and write them to ``anomalies_isolation_forest``."""
    anomalies = write_forest_report(
        fit_activity_forest(_load_activity_features(spark, data_dir)), output_dir
    )
    return anomalies.select("user_id", *ACTIVITY_FEATURES, "anomaly", "anomaly_score")


def isolation_forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users scored and flagged by the activity isolation forest, and the features used."""
    return fit_activity_forest(_load_activity_features(spark, data_dir)).metrics()


def forest_spend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user with an isolation forest on activity and spending, flagging the most anomalous tenth."""
    features = materialize(user_activity_features(spark, data_dir))
    forest = run_isolation_forest(
        features, ACTIVITY_FEATURES + SPENDING_FEATURES, SPEND_CONTAMINATION
    )
    log_summary("Isolation forest", forest.metrics())
    return forest.scored


def _load_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(build_user_features(load_clean_shop_events(spark, data_dir)))


def _find_deduplicated_outliers(
    events: DataFrame, metric: str, by: Sequence[str] = ()
) -> DataFrame:
    """Find outliers in a raw event log. Full rows are deduplicated only after filtering down to the few outliers."""
    moments = compute_moments(clean(events, keep=[metric, *by]), metric, by)
    return restore_export_column_names(
        clean(outliers(events, metric, by=by, figures=moments))
    )
