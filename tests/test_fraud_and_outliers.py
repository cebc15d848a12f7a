import math

import pytest

from footfall.operators.fraud import (
    FraudThresholds,
    suspicious_users,
    compute_user_indicators,
)
from footfall.operators.outliers import compute_moments, outliers, merge_moments
from tests.support import (
    EVENTS_SCHEMA,
    PRICED_EVENTS_SCHEMA,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
)


def make_priced_events_df(spark, prices):
    return make_df(
        spark,
        [
            (user, "view", timestamp_at(hours=12), price)
            for user, price in enumerate(prices)
        ],
        PRICED_EVENTS_SCHEMA,
    )


def test_fraud_rule_thresholds_are_exclusive(spark):
    def make_events(
        user, day_count=0, night_count=0, event_types=("view", "cart"), price=1.0
    ):
        hours = [12] * day_count + [5] * night_count
        return [
            (user, event_types[i % len(event_types)], timestamp_at(hours=hour), price)
            for i, hour in enumerate(hours)
        ]

    rows = [
        *make_events(1, 100),
        *make_events(2, 101),
        *make_events(3, 20, event_types=["view"]),
        *make_events(4, 21, event_types=["view"]),
    ]
    rows += [
        *make_events(5, 1, 4),
        *make_events(6, 1, 5),
        *make_events(7, 1, price=500.0),
        *make_events(8, 0, 101, [""]),
    ]
    assert collect_sorted_rows(
        suspicious_users(make_df(spark, rows, PRICED_EVENTS_SCHEMA))
    ) == [
        (2, "high_frequency", 101, 1),
        (4, "low_diversity", 21, 1),
        (6, "night_activity", 6, 1),
        (7, "high_value_transaction", 1, 1),
        (8, "high_frequency, low_diversity, night_activity", 101, 3),
    ]


def test_fraud_rules_use_existing_hour_column_and_allow_missing_price_column(spark):
    events = make_df(
        spark,
        [(1, "view", timestamp_at(minutes=n), n % 24) for n in range(200)],
        f"{EVENTS_SCHEMA}, hour int",
    )
    assert collect_sorted_rows(compute_user_indicators(events)) == [
        (1, 200, 1, 0.27, None, None)
    ]
    assert collect_sorted_rows(suspicious_users(events), "flags") == [
        ("high_frequency, low_diversity",)
    ]
    assert collect_sorted_rows(
        suspicious_users(events, FraudThresholds(200, 200, 0.25)), "flags"
    ) == [("night_activity",)]


def test_precomputed_counts_determine_which_users_are_evaluated(spark):
    night_events = make_df(
        spark, [(user, "view", timestamp_at()) for user in (1, 2, 4)]
    )
    user_counts = make_df(
        spark, [(1, 4), (3, 500), (4, 1)], "user_id bigint, total_events bigint"
    )
    flagged_users = suspicious_users(night_events, user_counts=user_counts)
    assert collect_sorted_rows(flagged_users) == [
        (3, "high_frequency", 500, 1),
        (4, "night_activity", 1, 1),
    ]


def test_outliers_use_sample_stddev(spark):
    events = make_priced_events_df(
        spark, [100.0] * 90 + [5000.0] * 10 + [None, math.nan, math.inf]
    )
    actual = collect_sorted_rows(
        outliers(events, "price", sigmas=2), "anomaly_type", "deviation", "group_mean"
    )
    assert actual == [("too_high", pytest.approx(2.985, abs=1e-3), 590)] * 10
    assert collect_sorted_rows(outliers(events, "price")) == []


def test_detects_low_outliers(spark):
    events = make_priced_events_df(spark, [1.0] + [100.0] * 30)
    assert collect_sorted_rows(
        outliers(events, "price"), "user_id", "anomaly_type"
    ) == [(0, "too_low")]


def test_constant_column_has_no_outliers_across_partitions(spark):
    events = make_priced_events_df(spark, [0.1] * 1003).repartition(7)
    assert collect_sorted_rows(compute_moments(events, "price")) == [(1003, 0.1, 0)]
    assert collect_sorted_rows(outliers(events, "price", sigmas=0)) == []
    assert collect_sorted_rows(suspicious_users(events)) == []


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1.0, 2.0, 9.0], [4.0, 40.0]),
        ([3.0], [5.0]),
        ([], [5.0]),
        ([], []),
        ([0.1] * 3, [0.1] * 7),
    ],
)
def test_merged_moments_match_moments_of_combined_data(spark, first, second):
    partial_moments = [
        compute_moments(make_priced_events_df(spark, prices), "price")
        for prices in (first, second)
    ]
    assert_same_rows(
        merge_moments(*partial_moments),
        collect_sorted_rows(
            compute_moments(make_priced_events_df(spark, first + second), "price")
        ),
    )
