"""Mapping of every job that can be expressed in SQL to its reference query."""

from footfall.plans import (
    anomalies,
    anomalies_sql,
    clusters,
    clusters_sql,
    cohorts,
    cohorts_sql,
    dashboard,
    dashboard_sql,
    deliveries,
    deliveries_sql,
    funnels,
    funnels_sql,
    preparation,
    preparation_sql,
    samples,
    samples_sql,
    segments,
    segments_sql,
    sessions,
    sessions_sql,
    streams,
    streams_sql,
    volume,
    volume_sql,
)

JOBS_WITH_SQL = {
    preparation.csv_round_trip: preparation_sql.RELOADED_EVENTS,
    preparation.standard_app_events: preparation_sql.STANDARD_APP_EVENTS,
    preparation.parsed_client_times: preparation_sql.PARSED_CLIENT_TIMES,
    preparation.ingest_profile: preparation_sql.INGEST_PROFILE,
    preparation.dedupe_events: preparation_sql.DISTINCT_EVENTS,
    preparation.clean_events: preparation_sql.CLEAN_EVENTS,
    preparation.cleaning_audit: preparation_sql.CLEANING_AUDIT,
    preparation.calendar_features: preparation_sql.CALENDAR_FEATURES,
    sessions.sessionize_events: sessions_sql.SESSIONIZED_EVENTS,
    sessions.session_summary: sessions_sql.SESSION_SUMMARY,
    sessions.session_gap_sweep: sessions_sql.SESSION_GAP_SWEEP,
    sessions.cross_source_sessions: sessions_sql.CROSS_SOURCE_SESSIONS,
    funnels.funnel_report: funnels_sql.FUNNEL_REPORT,
    funnels.funnel_by_brand: funnels_sql.FUNNEL_BY_BRAND,
    funnels.category_drop_offs: funnels_sql.CATEGORY_DROP_OFFS,
    funnels.funnels_from_specs: funnels_sql.FUNNELS_FROM_SPECS,
    funnels.overall_conversion: funnels_sql.OVERALL_CONVERSION,
    funnels.conversion_time_per_user: funnels_sql.CONVERSION_TIME_PER_USER,
    funnels.conversion_time_stats: funnels_sql.CONVERSION_TIME_STATS,
    funnels.session_funnel_by_month: funnels_sql.SESSION_FUNNEL_BY_MONTH,
    funnels.funnel_by_cohort: funnels_sql.FUNNEL_BY_COHORT,
    funnels.funnel_in_time_order: funnels_sql.FUNNEL_IN_TIME_ORDER,
    funnels.funnel_drop_offs: funnels_sql.FUNNEL_DROP_OFFS,
    cohorts.retention_matrix_report: cohorts_sql.RETENTION_MATRIX,
    cohorts.user_cohorts: cohorts_sql.USER_COHORTS,
    cohorts.retention_cells: cohorts_sql.RETENTION_CELLS,
    cohorts.retention_by_registration: cohorts_sql.RETENTION_BY_REGISTRATION,
    cohorts.cohort_behavior: cohorts_sql.COHORT_BEHAVIOR,
    cohorts.cohort_best_worst: cohorts_sql.COHORT_BEST_WORST,
    cohorts.average_retention: cohorts_sql.AVERAGE_RETENTION,
    cohorts.retention_curves: cohorts_sql.RETENTION_CURVES,
    cohorts.cohort_revenue_curve: cohorts_sql.COHORT_REVENUE_CURVE,
    segments.rfm_segments_report: segments_sql.RFM_SEGMENTS,
    segments.rfm_metrics: segments_sql.RFM_METRICS,
    segments.rfm_revenue_at_date: segments_sql.RFM_REVENUE_AT_DATE,
    segments.rfm_quantile_scores: segments_sql.RFM_QUANTILE_SCORES,
    segments.rfm_purchase_count_scores: segments_sql.RFM_PURCHASE_COUNT_SCORES,
    segments.segment_profile: segments_sql.SEGMENT_PROFILE,
    segments.funnel_by_rfm_segment: segments_sql.FUNNEL_BY_RFM_SEGMENT,
    segments.segment_migration: segments_sql.SEGMENT_MIGRATION,
    segments.rfm_monthly_snapshots: segments_sql.RFM_MONTHLY_SNAPSHOTS,
    segments.segment_distribution: segments_sql.SEGMENT_DISTRIBUTION,
    clusters.standardize_rfm: clusters_sql.STANDARDIZED_RFM,
    clusters.assign_clusters: clusters_sql.ASSIGNED_CLUSTERS,
    clusters.cluster_profile: clusters_sql.CLUSTER_PROFILE,
    anomalies.suspicious_users_report: anomalies_sql.SUSPICIOUS_USERS,
    anomalies.price_anomalies_report: anomalies_sql.PRICE_ANOMALIES,
    anomalies.user_activity_features: anomalies_sql.USER_ACTIVITY_FEATURES,
    anomalies.fraud_indicators: anomalies_sql.FRAUD_INDICATORS,
    anomalies.revenue_outliers: anomalies_sql.REVENUE_OUTLIERS,
    anomalies.category_price_outliers: anomalies_sql.CATEGORY_PRICE_OUTLIERS,
    volume.daily_volume_report: volume_sql.DAILY_VOLUME,
    volume.event_counts: volume_sql.EVENT_COUNTS,
    volume.trailing_volume_anomalies: volume_sql.TRAILING_VOLUME_ANOMALIES,
    volume.brand_volume_anomalies: volume_sql.BRAND_VOLUME_ANOMALIES,
    dashboard.top_anomalies: dashboard_sql.TOP_ANOMALIES,
    samples.ks_two_sample: samples_sql.PRICE_DISTRIBUTION_TESTS,
    samples.sample_drift: samples_sql.SAMPLE_DRIFT,
    samples.rfm_sample_report: samples_sql.RFM_SAMPLE_REPORT,
    samples.activity_sample_report: samples_sql.ACTIVITY_SAMPLE_REPORT,
    deliveries.merge_deliveries: deliveries_sql.MERGED_EVENTS,
    deliveries.upsert_user_rfm: deliveries_sql.UPDATED_USER_RFM,
    deliveries.resessionize_late_events: deliveries_sql.REPAIRED_SESSIONS,
    deliveries.retention_refresh: deliveries_sql.REFRESHED_RETENTION,
    streams.stream_clean_events: streams_sql.DATED_DELIVERED_EVENTS,
    streams.stream_sessions: streams_sql.SESSIONS,
    streams.stream_funnel: funnels_sql.PURCHASE_FUNNEL,
    streams.stream_hourly_volume: streams_sql.HOURLY_VOLUME,
    streams.stream_fraud_flags: anomalies_sql.SUSPICIOUS_USERS,
    streams.stream_price_alerts: streams_sql.PRICE_ALERTS,
    streams.stream_cluster_assignment: streams_sql.USER_CLUSTERS,
}
