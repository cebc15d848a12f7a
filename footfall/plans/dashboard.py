"""Jobs that produce the data for the summary dashboard."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.frames import union_by_name
from footfall.operators.cohorts import retention_from_users
from footfall.operators.fraud import flag_users, suspicious_users
from footfall.operators.funnels import funnel_from_totals
from footfall.operators.outliers import outliers
from footfall.operators.rfm import add_scores, add_segment, compute_rfm_from_totals
from footfall.operators.summary import (
    build_insights,
    compute_kpis,
    rank_top_n,
    build_user_profiles,
    merge_flagged_users,
)
from footfall.operators.volume import find_volume_anomalies, build_volume_series
from footfall.plans.anomalies import fit_activity_forest
from footfall.plans.inputs import load_clean_shop_events
from footfall.session import run_concurrently
from footfall.workspace import materialize


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs: users, events, conversion, session length, month-1 retention and flagged user count."""
    users = _load_user_profiles(spark, data_dir)
    return compute_kpis(
        users,
        funnel_from_totals(users),
        retention_from_users(users),
        _find_users_to_review(users),
    )


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text summaries of the first critical drop-off, largest segment, month-1 retention and anomalous users."""
    users = _load_user_profiles(spark, data_dir)
    scored, users_to_review = run_concurrently(
        spark,
        [
            partial(add_scores, compute_rfm_from_totals(users)),
            partial(_find_users_to_review, users),
        ],
    )
    return build_insights(
        funnel_from_totals(users),
        add_segment(scored),
        retention_from_users(users),
        users_to_review,
    )


def anomalous_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users flagged by the fraud rules or the isolation forest."""
    return _find_users_to_review(_load_user_profiles(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five each of users by risk score, price outliers by deviation and days by volume deviation."""
    events = load_clean_shop_events(spark, data_dir, "event_type", "price")
    volume_anomalies = find_volume_anomalies(
        build_volume_series(events)
    ).withColumnRenamed("bucket", "timestamp")
    top_by_kind = {
        "user": rank_top_n(suspicious_users(events), "risk_score", ["user_id"]),
        "price": rank_top_n(
            outliers(events, "price"), "deviation", ["user_id", "timestamp"]
        ),
        "day": rank_top_n(
            volume_anomalies.filter("deviation IS NOT NULL"), "deviation", ["timestamp"]
        ),
    }
    combined = union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in top_by_kind.items()
    )
    return combined.selectExpr(
        "kind", "position", "user_id", "timestamp AS event_time", "score"
    )


def _load_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_user_profiles(
            load_clean_shop_events(spark, data_dir, "event_type", "price")
        )
    )


def _find_users_to_review(users: DataFrame) -> DataFrame:
    return merge_flagged_users(flag_users(users), fit_activity_forest(users).outliers())
