"""End-to-end analysis pipeline that reads a directory of CSV exports and writes nine reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from footfall.operators import cohorts, funnels
from footfall.operators.cleaning import add_calendar_columns
from footfall.operators.cluster_quality import (
    EXACT_USERS_IN_SWEEP,
    MIN_CLUSTERS,
    silhouette_users,
)
from footfall.operators.fraud import (
    DEFAULT_THRESHOLDS,
    FraudThresholds,
    flag_users,
    order_by_risk,
)
from footfall.operators.outliers import outliers
from footfall.operators.rfm import RFM_METRICS, compute_rfm_from_totals
from footfall.operators.sampling import sample_by_key
from footfall.operators.sessions import DEFAULT_GAP, compute_session_numbers, sessionize
from footfall.operators.summary import (
    build_insights,
    compute_kpis,
    rank_top_n,
    build_user_overview,
    build_user_profiles,
    merge_flagged_users,
)
from footfall.operators.validation import compare_samples, log_sample_comparison
from footfall.operators.volume import add_rolling_bands, build_volume_series
from footfall.plans.anomalies import fit_activity_forest, write_forest_report
from footfall.plans.clusters import (
    MAX_REPORTED_CLUSTERS,
    select_best_model,
    write_cluster_report,
)
from footfall.plans.exports import cleaned_once
from footfall.plans.segments import publish_segments
from footfall.reporting import log_summary, write_report
from footfall.session import run_concurrently
from footfall.sources.csv_fields import DEFAULT_OPTIONS, CsvOptions, parse_fields
from footfall.sources.csv_files import load_csv_as_text
from footfall.sources.files import Store
from footfall.sources.schema import require_columns, ensure_price_column
from footfall.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisSettings:
    """Pipeline settings. Clusters are fitted on all users, or on a validated sample if ``max_fitted_users`` is set."""

    csv: CsvOptions = DEFAULT_OPTIONS
    steps: Sequence[str] = funnels.PURCHASE_FUNNEL
    gap: timedelta = DEFAULT_GAP
    fraud_limits: FraudThresholds = DEFAULT_THRESHOLDS
    max_clusters: int = MAX_REPORTED_CLUSTERS
    max_fitted_users: int | None = None


DEFAULT_SETTINGS = AnalysisSettings()


class AnalysisResult(NamedTuple):
    """A single-row summary of the written reports, and the ``build_user_overview`` output for all users."""

    description: DataFrame
    users: DataFrame


def run_analysis(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> AnalysisResult:
    """Analyse the CSV export at ``input_path`` and write each report to its own subdirectory of ``output_dir``.

    Overwrites existing reports and logs KPIs, insights and unparseable fields. If the export has no prices, purchase
    count is used as monetary value and price anomaly detection is skipped. The CSV text is parsed once; the analyses
    then run concurrently, most of them on a shared table with one row per user.
    """
    raw_records = require_columns(
        load_csv_as_text(spark, input_path, settings.csv), source=input_path
    )
    with cleaned_once(parse_fields(raw_records, settings.csv), input_path) as events:
        return _analyse_events(add_calendar_columns(events), output_dir, settings)


def _analyse_events(
    events: DataFrame, output_dir: str, settings: AnalysisSettings
) -> AnalysisResult:
    spark = events.sparkSession
    users = materialize(
        build_user_profiles(events, settings.steps, settings.gap, settings.fraud_limits)
    )
    rfm = materialize(compute_rfm_from_totals(users).select("user_id", *RFM_METRICS))

    (
        clustered,
        forest_outliers,
        price_outliers,
        segmented,
        retention,
        flagged,
        funnel,
        volume_anomalies,
    ) = run_concurrently(
        spark,
        [
            partial(_write_clusters, rfm, settings, output_dir),
            lambda: write_forest_report(fit_activity_forest(users), output_dir),
            partial(_write_events_and_price_outliers, events, settings, output_dir),
            partial(publish_segments, rfm, output_dir),
            partial(_write_retention, users, output_dir),
            partial(_write_suspicious_users, users, settings, output_dir),
            partial(_funnel, users, settings, output_dir),
            partial(_write_volume_anomalies, events, output_dir),
        ],
    )

    users_to_review = merge_flagged_users(flagged, forest_outliers)
    summary = users.agg(
        expr("coalesce(sum(total_events), 0) AS total_events"),
        expr("count(*) AS total_users"),
        expr("coalesce(sum(total_sessions), 0) AS total_sessions"),
    ).withColumns(
        {
            "funnel_buyers": funnel.agg(F.min("users")).scalar(),
            "cohorts": _rows(retention.filter("period_number = 0")),
            "segmented_users": _rows(segmented),
            "clustered_users": _rows(clustered),
            "n_clusters": coalesce(
                clustered.agg(F.max("n_clusters")).scalar(), lit(MIN_CLUSTERS)
            ),
            "suspicious_users": _rows(flagged),
            "price_anomalies": _rows(price_outliers),
            "forest_anomalies": _rows(forest_outliers),
            "volume_anomalies": _rows(volume_anomalies),
        }
    )
    *_, summary = run_concurrently(
        spark,
        [
            partial(
                log_summary,
                "Headline figures",
                compute_kpis(users, funnel, retention, users_to_review),
            ),
            partial(
                log_summary,
                "Findings",
                build_insights(funnel, segmented, retention, users_to_review).select(
                    "finding"
                ),
            ),
            partial(materialize, summary),
        ],
    )
    return AnalysisResult(summary, build_user_overview(users, settings.steps))


def _write_events_and_price_outliers(
    events: DataFrame, settings: AnalysisSettings, output_dir: str
) -> DataFrame:
    session_numbers = materialize(compute_session_numbers(events, settings.gap))
    # Recompute the calendar columns after the join to keep them out of the shuffle.
    write_report(
        add_calendar_columns(sessionize(events, settings.gap, session_numbers)),
        "processed_events",
        output_dir,
    )
    report_path = f"{output_dir}/price_anomalies"
    if "price" not in events.columns and not Store(
        events.sparkSession, report_path
    ).exists(report_path):
        log.info("Skipping price anomalies: the export has no prices")
        return events.limit(0)
    price_outliers = materialize(
        sessionize(
            outliers(ensure_price_column(events), "price").drop("group_mean"),
            settings.gap,
            session_numbers,
        )
    )
    write_report(price_outliers, "price_anomalies", output_dir)
    log_summary(
        "Most extreme prices",
        rank_top_n(price_outliers, "deviation", ["user_id", "timestamp", "price"]),
    )
    return price_outliers


def _funnel(users: DataFrame, settings: AnalysisSettings, output_dir: str) -> DataFrame:
    funnel = materialize(
        funnels.add_severity(funnels.funnel_from_totals(users, settings.steps))
    )
    write_report(funnel, "funnel_analysis", output_dir)
    log_summary("Funnel", funnel)
    return funnel


def _write_retention(users: DataFrame, output_dir: str) -> DataFrame:
    retention = materialize(cohorts.retention_from_users(users))
    write_report(
        cohorts.retention_matrix(retention).orderBy("cohort_period"),
        "retention_matrix",
        output_dir,
    )
    log_summary("Cohorts after one month", cohorts.best_and_worst_cohorts(retention))
    return retention


def _write_clusters(
    rfm: DataFrame, settings: AnalysisSettings, output_dir: str
) -> DataFrame:
    train_df = (
        sample_by_key(rfm, settings.max_fitted_users)
        if settings.max_fitted_users
        else rfm
    )
    samples = {
        "Clustering sample": train_df,
        "Silhouette sample": silhouette_users(train_df, EXACT_USERS_IN_SWEEP),
    }
    for title, sample in samples.items():
        if sample is rfm:
            log.info("%s: all users", title)
        else:
            log_sample_comparison(compare_samples(rfm, sample, RFM_METRICS), title)
    return write_cluster_report(
        rfm, select_best_model(train_df, settings.max_clusters), output_dir
    )


def _write_suspicious_users(
    users: DataFrame, settings: AnalysisSettings, output_dir: str
) -> DataFrame:
    flagged = flag_users(users, settings.fraud_limits)
    write_report(order_by_risk(flagged), "suspicious_users", output_dir)
    log_summary(
        "Riskiest users", rank_top_n(flagged, "risk_score", ["user_id", "flags"])
    )
    return flagged


def _write_volume_anomalies(events: DataFrame, output_dir: str) -> DataFrame:
    volume_anomalies = materialize(
        add_rolling_bands(build_volume_series(events)).filter("is_anomaly")
    )
    write_report(
        volume_anomalies.orderBy("bucket"), "time_series_anomalies", output_dir
    )
    return volume_anomalies


def _rows(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
