from datetime import datetime

import pytest

from footfall.operators import cohorts
from tests.support import EVENTS_SCHEMA, assert_same_rows, make_df, collect_sorted_rows

VISIT_DATES_BY_USER = {
    1: ["2023-12-31", "2024-01-01", "2024-01-20", "2024-03-05"],
    2: ["2023-12-01", "2024-01-31"],
    3: ["2023-12-15"],
    4: ["2024-01-10"],
    5: ["2024-03-01"],
}


@pytest.fixture
def events(spark):
    return make_df(
        spark,
        [
            (user, "view", datetime.fromisoformat(day))
            for user, days in VISIT_DATES_BY_USER.items()
            for day in days
        ],
    )


def test_cohort_is_month_of_first_event(events):
    user_cohorts = collect_sorted_rows(
        cohorts.first_event_cohorts(events), "user_id", "cohort_period"
    )
    assert [month for _, month in user_cohorts] == [
        "2023-12",
        "2023-12",
        "2023-12",
        "2024-01",
        "2024-03",
    ]


def test_periods_are_calendar_months(events):
    retention_df = (
        cohorts.retention(events)
        .filter("cohort_period = '2023-12'")
        .drop("cohort_period")
    )
    assert collect_sorted_rows(retention_df) == [
        (0, 3, 3, 100),
        (1, 2, 3, 66.67),
        (3, 1, 3, 33.33),
    ]


def test_retention_matrix_pivots_observed_periods_and_fills_gaps_with_zero(events):
    matrix = cohorts.retention_matrix(cohorts.retention(events))
    assert matrix.columns == ["cohort_period", "month_0", "month_1", "month_3"]
    assert collect_sorted_rows(matrix) == [
        ("2023-12", 100, 66.67, 33.33),
        ("2024-01", 100, 0, 0),
        ("2024-03", 100, 0, 0),
    ]


def test_comparisons_count_unobserved_months_as_zero(events):
    retention_df = cohorts.retention(events)
    assert collect_sorted_rows(cohorts.best_and_worst_cohorts(retention_df)) == [
        ("best", "2023-12", 66.67),
        ("worst", "2024-01", 0),
    ]
    assert_same_rows(
        cohorts.mean_retention(retention_df), [(0, 100), (1, 66.67 / 3), (2, 0)]
    )
    curves = cohorts.earliest_cohort_curves(retention_df, cohorts=2)
    assert [rate for *_, rate in collect_sorted_rows(curves)] == [
        100,
        66.67,
        33.33,
        100,
        0,
        0,
    ]


def test_custom_cohorts_exclude_unassigned_users(spark, events):
    custom_cohorts = make_df(
        spark,
        [(2, datetime(2024, 1, 9)), (3, None)],
        "user_id bigint, cohort_date timestamp_ntz",
    )
    assert collect_sorted_rows(cohorts.retention(events, custom_cohorts)) == [
        ("2024-01", -1, 1, 1, 100),
        ("2024-01", 0, 1, 1, 100),
    ]
    assert collect_sorted_rows(cohorts.behavior_by_cohort(events, custom_cohorts)) == [
        ("2024-01", 1, 2, 2.0, 1.0)
    ]


def test_cohort_session_metrics_ignore_null_session_ids(spark):
    day = datetime(2024, 1, 1)
    rows = [
        (1, "view", day, "a", None),
        (1, "view", day, "a", None),
        (1, "view", day, None, None),
        (2, "view", day, "b", None),
    ]
    events = make_df(spark, rows, f"{EVENTS_SCHEMA}, session_id string, revenue double")
    assert collect_sorted_rows(
        cohorts.behavior_by_cohort(events, session_column="session_id")
    ) == [("2024-01", 2, 4, 2, 1.5, 0, 0)]
