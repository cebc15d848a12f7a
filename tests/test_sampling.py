from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, desc

from footfall.operators import sampling
from footfall.operators.validation import (
    compare_samples,
    ks_test,
    log_sample_comparison,
)
from footfall.plans import samples
from footfall.plans.clusters_sql import CLUSTER_PROFILE
from footfall.plans.inputs_sql import CLEAN_SHOP_EVENTS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
)

SAMPLERS = {
    "by_key": lambda df, **options: sampling.sample_by_key(df, 100, **options),
    "rows": lambda df, **options: sampling.sample_exact_rows(
        df.selectExpr("user_id % 700"), 100, **options
    ),
    "stratified": lambda df, **options: sampling.sample_by_stratum(
        df, "group", 100, **options
    ),
}


@pytest.fixture
def users(spark):
    return spark.range(5000).selectExpr("id AS user_id", "id % 4 AS group")


def values(spark, numbers):
    return make_df(spark, [(number,) for number in numbers], "x double")


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sample_depends_on_seed_not_row_order_or_partitioning(users, draw):
    sampled_rows = collect_sorted_rows(draw(users))
    assert len(sampled_rows) == 100
    assert (
        collect_sorted_rows(draw(users.orderBy(desc("user_id")).repartition(3)))
        == sampled_rows
    )
    assert collect_sorted_rows(draw(users, seed=7)) != sampled_rows


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sample_is_unchanged_when_prefilter_returns_too_few_candidates(
    users, draw, monkeypatch
):
    sampled_rows = collect_sorted_rows(draw(users))
    monkeypatch.setattr(sampling, "SHORTLIST_MARGIN", -3.0)
    assert collect_sorted_rows(draw(users)) == sampled_rows


def test_returns_all_rows_when_input_is_smaller_than_sample_size(users):
    small_df = users.filter("user_id < 60")
    assert [sampler(small_df).count() for sampler in SAMPLERS.values()] == [60] * 3


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 - id % 3000 ELSE id END AS x"
    )
    sample_counts = Counter(
        x for (x,) in collect_sorted_rows(sampling.sample_exact_rows(df, 9000))
    )
    unique_counts = [
        count for x, count in sample_counts.items() if x is not None and x >= 0
    ]
    duplicate_counts = [
        count for x, count in sample_counts.items() if x is not None and x < 0
    ]
    assert sample_counts.total() == 9000 and set(unique_counts) == {1}
    assert [
        sample_counts[None],
        sum(duplicate_counts),
        sum(unique_counts),
    ] == pytest.approx([3000] * 3, abs=170)
    assert np.var(
        duplicate_counts + [0] * (1000 - len(duplicate_counts))
    ) == pytest.approx(30 * 0.1 * 0.9, rel=0.2)


def test_small_and_null_strata_get_at_least_one_row(spark):
    df = spark.range(1000).selectExpr(
        "id AS user_id",
        "CASE WHEN id > 100 THEN 'big' WHEN id > 1 THEN 'small' END AS size",
    )
    stratum_counts = (
        sampling.sample_by_stratum(df, "size", 50)
        .groupBy("size", "stratum_size")
        .count()
    )
    assert collect_sorted_rows(stratum_counts) == [
        ("big", 899, 44),
        ("small", 99, 4),
        (None, 2, 1),
    ]


def test_row_sample_preserves_shop_event_distributions(spark, data_dir):
    all_rows = run_duckdb_query("FROM shop_events", data_dir)
    sampled_rows = collect_sorted_rows(samples.sample_rows(spark, data_dir))
    assert len(sampled_rows) == min(10_000, len(all_rows)) and not Counter(
        map(repr, sampled_rows)
    ) - Counter(map(repr, all_rows))
    for key_fn in (
        lambda row: row[0] and row[0].month,
        lambda row: row[1],
        lambda row: row[7],
    ):
        full_counts, sample_counts = Counter(map(key_fn, all_rows)), Counter(
            map(key_fn, sampled_rows)
        )
        assert all(
            abs(sample_counts[key] / len(sampled_rows) - n / len(all_rows)) <= 0.02
            for key, n in full_counts.items()
        )


def test_edge_case_rows_are_sampled_unchanged(spark, awkward_dir):
    full_counts = Counter(map(repr, run_duckdb_query("FROM shop_events", awkward_dir)))
    sample_counts = Counter(
        map(
            repr,
            collect_sorted_rows(
                samples.sample_rows(spark, awkward_dir, full_counts.total() - 3)
            ),
        )
    )
    assert (
        full_counts - sample_counts
    ).total() == 3 and not sample_counts - full_counts


def test_user_sample_includes_all_events_of_sampled_users(spark, data_dir):
    events = run_duckdb_query(CLEAN_SHOP_EVENTS, data_dir)
    sampled_rows = collect_sorted_rows(samples.sample_users(spark, data_dir))
    full_counts, sample_counts = (
        Counter(row[7] for row in rows) for rows in (events, sampled_rows)
    )
    assert len(sample_counts) == min(1000, len(full_counts))
    assert_same_rows(sampled_rows, [row for row in events if row[7] in sample_counts])
    assert (
        brute_force.ks_statistic(
            list(full_counts.values()), list(sample_counts.values())
        )
        < 0.05
    )


def test_stratified_sample_fills_each_cluster_quota(spark, data_dir):
    cluster_sizes = {
        row[0]: row[-1] for row in run_duckdb_query(CLUSTER_PROFILE, data_dir)
    }
    sample_size = sum(cluster_sizes.values()) // 2
    sample = samples.sample_stratified(spark, data_dir, sample_size)
    sample_counts = sample.groupBy("cluster", "cluster_size").agg(
        count_distinct("user_id")
    )
    assert_same_rows(
        sample_counts,
        [
            (cluster, n, max(1, sample_size * n // sum(cluster_sizes.values())))
            for cluster, n in cluster_sizes.items()
        ],
    )


@pytest.mark.parametrize(
    ("full", "sample", "expected"),
    [
        ([1, 2, 3, 4], [3, 4, None], (4, 2, 0.5, 0.892778, True)),
        ([1, 2, 2], [2, 1, 2], (3, 3, 0, 1, True)),
        (range(50), range(50, 100), (50, 50, 1, 0, False)),
    ],
)
def test_ks_on_known_cases(spark, full, sample, expected):
    assert_same_rows(
        ks_test(values(spark, full), values(spark, sample), "x"), [expected]
    )


@pytest.mark.parametrize("shift", [-0.3, 0.3])
def test_ks_statistic_matches_brute_force_with_ties(spark, as_if_large, shift):
    rng = np.random.default_rng(9)
    full = rng.normal(size=3000).round(2)
    sample = rng.normal(shift, 1.5, 90).round(1)
    (actual,) = collect_sorted_rows(
        ks_test(values(spark, full), values(spark, sample), "x"), "ks_statistic"
    )
    assert actual == (pytest.approx(brute_force.ks_statistic(full, sample), abs=1e-6),)


def test_comparison_reports_drift_and_warns(spark, logged):
    comparison = compare_samples(
        values(spark, range(1, 101)), values(spark, range(61, 101)), ["x", "absent"]
    )
    row = comparison.first()
    assert (
        row.sample_rate_pct,
        row.full_mean,
        row.sample_median,
        row.mean_diff_pct,
    ) == (40, 50.5, 80.5, 59.41)
    assert row.interpretation == "KS=0.600000, p=0.000000 → NOT REPRESENTATIVE"
    assert not log_sample_comparison(comparison, "Panel") and not row.all_representative
    assert "Panel is not representative in x" in logged.text


@pytest.mark.parametrize(("full", "sample"), [([0.0], []), ([], [1.0]), ([], [])])
def test_comparison_reports_insufficient_data_for_empty_input(spark, full, sample):
    comparison = compare_samples(values(spark, full), values(spark, sample), ["x"])
    actual = collect_sorted_rows(
        comparison,
        "ks_statistic",
        "p_value",
        "is_representative",
        "interpretation",
        "mean_diff_pct",
    )
    assert actual == [(0, 1, True, "Insufficient data", None)]
