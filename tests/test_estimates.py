import numpy as np
import pytest

from footfall.operators import estimates
from footfall.operators.cohorts import retention
from footfall.operators.funnels import funnel
from footfall.plans import estimates as jobs
from footfall.plans import estimates_sql, segments_sql
from tests.support import assert_matches_sql, collect_sorted_rows, run_duckdb_query


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_active_users_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = sorted(run_duckdb_query(estimates_sql.EXACT_ACTIVE_USERS, data_dir))
    expected = [
        (grain, start, pytest.approx(user_count, rel=0.03, abs=1))
        for grain, start, user_count in exact_counts
    ]
    assert collect_sorted_rows(jobs.approx_active_users(spark, data_dir)) == expected


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir", "eventless_dir"])
def test_sketches_are_exact_below_capacity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        jobs.approx_retention(spark, data_dir), estimates_sql.EXACT_RETENTION, data_dir
    )
    assert_matches_sql(
        jobs.approx_funnel(spark, data_dir),
        estimates_sql.EXACT_CATEGORY_FUNNELS,
        data_dir,
    )


def test_funnel_estimates_above_sketch_capacity_are_within_tolerance_and_non_increasing(
    spark,
):
    events = spark.range(900_000).selectExpr(
        "pmod(hash(id), 400000) AS user_id",
        "element_at(array('view', 'view', 'cart', 'purchase'), int(id % 4) + 1) AS event_type",
    )
    exact_counts, estimated_counts = (
        [
            count
            for _, count in collect_sorted_rows(
                funnel_fn(events), "step_number", "users"
            )
        ]
        for funnel_fn in (funnel, estimates.estimate_funnels)
    )
    assert estimated_counts != exact_counts and estimated_counts == pytest.approx(
        exact_counts, abs=0.015 * 400_000
    )
    assert estimated_counts == sorted(estimated_counts, reverse=True)


def test_estimated_retention_covers_all_cohorts_including_single_user_cohort(spark):
    events = (
        spark.range(600_000)
        .selectExpr("id AS user_id", "IF(id = 0, 28, int(id % 28)) AS start")
        .selectExpr(
            "*", "explode(array(start, start + pmod(hash(user_id), 70))) AS month"
        )
        .selectExpr(
            "user_id",
            "TIMESTAMP_NTZ '2020-01-09' + make_ym_interval(0, month) AS timestamp",
        )
    )
    estimated_df = estimates.estimate_retention(events).drop("retention_rate").cache()
    assert collect_sorted_rows(estimated_df.filter("users > 0")) == collect_sorted_rows(
        retention(events).drop("retention_rate")
    )
    assert estimated_df.filter(
        "cohort_size = 1"
    ).count() == 69 and estimated_df.count() == sum(range(69, 98))
    estimated_df.unpersist()


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_quintile_edges_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, *columns = np.array(run_duckdb_query(segments_sql.RFM_METRICS, data_dir)).T
    metrics = dict(zip(["recency", "frequency", "monetary"], columns))
    edges = collect_sorted_rows(jobs.approx_rfm_edges(spark, data_dir))
    assert len(edges) == 12
    for metric, percentile, edge in edges:
        assert (
            (metrics[metric] < edge).mean() - 0.002
            <= percentile / 100
            <= (metrics[metric] <= edge).mean() + 0.002
        )


def test_estimate_jobs_handle_empty_input(spark, eventless_dir):
    assert collect_sorted_rows(jobs.approx_active_users(spark, eventless_dir)) == []
    assert collect_sorted_rows(jobs.approx_rfm_edges(spark, eventless_dir)) == []
