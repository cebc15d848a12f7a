"""Check the executed-plan properties that jobs need in order to scale to large event logs."""

import re

import pytest

from footfall import frames
from footfall.operators.sessions import sessionize
from footfall.operators.summary import build_user_profiles
from footfall.plans import (
    anomalies,
    cohorts,
    dashboard,
    estimates,
    funnels,
    samples,
    segments,
    sessions,
    volume,
)
from footfall.plans.anomalies_sql import CATEGORY_PRICE_OUTLIERS
from footfall.plans.inputs import load_clean_shop_events
from tests.support import assert_matches_sql, get_executed_plan


def profiles(spark, data_dir):
    return build_user_profiles(
        load_clean_shop_events(spark, data_dir, "event_type", "price")
    )


@pytest.mark.parametrize(
    "job",
    [
        sessions.session_summary,
        sessions.session_gap_sweep,
        cohorts.retention_curves,
        cohorts.cohort_revenue_curve,
        segments.rfm_metrics,
        anomalies.fraud_indicators,
        volume.brand_volume_anomalies,
        estimates.approx_retention,
        profiles,
    ],
    ids=lambda job: job.__name__,
)
def test_job_scans_events_once_without_python_udfs_or_cross_joins(
    spark, small_dir, as_if_large, job
):
    plan = get_executed_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_per_user_analyses_share_shuffles(spark, small_dir):
    plan = get_executed_plan(profiles(spark, small_dir))
    assert (
        len(re.findall(r"- Exchange hashpartitioning", plan)) == 3
        and "Join" not in plan
    )


def test_dashboard_scans_events_once(spark, small_dir, stored_plans):
    final_plan = get_executed_plan(dashboard.kpi_summary(spark, small_dir))
    assert sum("FileScan" in plan for plan in [*stored_plans, final_plan]) == 1


def test_row_sampling_uses_hashes_and_fetches_only_selected_rows(
    spark, shop_dir, as_if_large, stored_plans
):
    fetch_plan = get_executed_plan(samples.sample_rows(spark, shop_dir))
    assert not re.search(
        r"(Exchange|Aggregate).*(brand|category_code|user_session)",
        "".join(stored_plans),
    )
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi.*FileScan",
        fetch_plan,
        re.DOTALL,
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_multiple_funnels_do_not_shuffle_raw_events_by_type(
    spark, small_dir, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit)
    plan_above_scan = get_executed_plan(
        funnels.funnels_from_specs(spark, small_dir)
    ).split("FileScan parquet [event_time")[0]
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)", plan_above_scan)[-1]
        == "user_id"
    )


def test_three_anomaly_types_share_one_deduplication(spark, small_dir):
    # The second scan is filtered to extreme prices only.
    assert (
        get_executed_plan(dashboard.top_anomalies(spark, small_dir)).count("FileScan")
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [funnels.funnel_by_cohort, cohorts.retention_cells],
    ids=lambda job: job.__name__,
)
def test_duplicate_insensitive_jobs_prune_columns_and_push_down_filters(
    spark, small_dir, configure, job
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(job(spark, small_dir))
    assert (
        "struct<event_time:timestamp_ntz,event_type:string,price:double,user_id:bigint>"
        in plan
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(price,0.0\)", plan)


def test_unused_text_columns_are_not_shuffled(spark, small_dir):
    shuffles = re.findall(
        r"Exchange hashpartitioning.*",
        get_executed_plan(segments.rfm_metrics(spark, small_dir)),
    )
    assert shuffles and not re.search(
        "brand|category_code|session_id", "".join(shuffles)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_category_stats_are_broadcast_only_within_row_limit(
    spark, small_dir, as_if_large, monkeypatch, limit, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit)
    outliers = anomalies.category_price_outliers(spark, small_dir)
    plan = get_executed_plan(outliers)
    assert join in plan and plan.count("FileScan") == 1
    assert_matches_sql(outliers, CATEGORY_PRICE_OUTLIERS, small_dir)


def test_sessionize_uses_skew_join_for_hot_time_bucket(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    events = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, id, 1) AS user_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL '0.001' SECOND * id AS timestamp",
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(sessionize(events))
