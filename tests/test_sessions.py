import random
import re
from collections import Counter
from datetime import timedelta

import pytest

from footfall.frames import union_by_name
from footfall.operators import sessions
from footfall.operators.activity import build_user_features
from footfall.operators.sessions import (
    parse_session_gap,
    build_partial_sessions,
    aggregate_sessions,
    sessionize,
)
from tests.support import (
    PRICED_EVENTS_SCHEMA,
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)


def compute_session_ids(spark, timestamps):
    events = sessionize(
        make_df(spark, [(1, "view", timestamp) for timestamp in timestamps])
    )
    return [
        session_id
        for _, session_id in collect_sorted_rows(events, "timestamp", "session_id")
    ]


def test_inactivity_longer_than_gap_starts_new_session(spark):
    assert compute_session_ids(
        spark, [timestamp_at(minutes=minute) for minute in (0, 15, 46, 60)]
    ) == ["1_1", "1_1", "1_2", "1_2"]


def test_tied_timestamps_and_inactivity_equal_to_gap_continue_session(spark):
    timestamps = [
        timestamp_at(),
        timestamp_at(),
        timestamp_at(minutes=30),
        timestamp_at(minutes=60, microseconds=1),
    ]
    assert compute_session_ids(spark, timestamps) == ["1_1", "1_1", "1_1", "1_2"]


@pytest.mark.parametrize("seconds", [0, 0.5, 2.5, 7])
def test_time_bucketed_sessionization_matches_sequential_reference(
    spark, as_if_large, seconds
):
    rng = random.Random(3)
    gap = timedelta(seconds=seconds)
    rows = sorted(
        (
            rng.choice([1, 1, 1, 2, 3]),
            "view",
            timestamp_at(seconds=rng.randint(-900, 900) / 2),
        )
        for _ in range(600)
    )
    session_counts = Counter()
    last_seen = {}
    expected = []
    for user_id, event_type, timestamp in rows:
        session_counts[user_id] += (
            user_id not in last_seen or timestamp - last_seen[user_id] > gap
        )
        last_seen[user_id] = timestamp
        expected.append(
            (user_id, event_type, timestamp, f"{user_id}_{session_counts[user_id]}")
        )

    events = make_df(spark, rng.sample(rows, len(rows)))
    assert_same_rows(sessionize(events, gap), expected)
    assert_same_rows(
        aggregate_sessions(events, gap).select("session_id", "events"),
        Counter(row[3] for row in expected).items(),
    )


def test_short_gaps_partition_windows_by_hour_without_changing_results(
    spark, as_if_large, monkeypatch
):
    rng, gap = random.Random(4), timedelta(seconds=50)
    rows = [
        (1, "view", timestamp_at(seconds=second)) for second in range(0, 12_000, 50)
    ]
    rows += [
        (rng.choice([1, 2]), "view", timestamp_at(seconds=rng.randint(-9_000, 20_000)))
        for _ in range(700)
    ]
    rows += [(2, "view", timestamp_at(days=days)) for days in (-3, 2)]
    events, initial_events, late_events = (
        make_df(spark, subset) for subset in (rows, rows[:400], rows[400:])
    )

    def build_results():
        merged = sessions.merge_partial_sessions(
            union_by_name(
                [
                    aggregate_sessions(initial_events, gap),
                    build_partial_sessions(late_events, gap),
                ]
            ),
            gap,
        )
        gap_comparison = sessions.compare_session_gaps(
            events, [(0, "seconds"), (50, "seconds"), (2, "hours")]
        )
        return [
            merged,
            gap_comparison,
            sessions.aggregate_user_sessions(events, gap).drop("active_months"),
        ]

    hour_partitioned_results = build_results()
    monkeypatch.setattr(sessions, "SHORT_GAP", timedelta(0))
    for actual, expected in zip(hour_partitioned_results, build_results()):
        assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
        user_window_pattern = re.compile(
            r"windowspecdefinition\(user_id#\w+, session_start"
        )
        assert user_window_pattern.search(
            get_executed_plan(expected)
        ) and not user_window_pattern.search(get_executed_plan(actual))


def test_high_volume_user_has_one_partial_session_per_time_bucket(spark):
    events = spark.range(86_400).selectExpr(
        "1 AS user_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL '1' SECOND * id AS timestamp",
    )
    assert build_partial_sessions(events).count() == 48
    assert collect_sorted_rows(aggregate_sessions(events), "session_id", "events") == [
        ("1_1", 86_400)
    ]


def test_sessionize_overwrites_source_session_ids_and_preserves_column_order(spark):
    events = make_df(
        spark,
        [(timestamp_at(), "token", "ann")],
        "timestamp timestamp_ntz, session_id string, user_id string",
    )
    assert collect_sorted_rows(sessionize(events)) == [(timestamp_at(), "ann_1", "ann")]


def test_parse_session_gap_converts_units_and_rejects_invalid_input():
    assert (
        parse_session_gap(2, "hours")
        == parse_session_gap(120)
        == parse_session_gap(7200, "seconds")
    )
    with pytest.raises(ValueError, match="days"):
        parse_session_gap(1, "days")
    with pytest.raises(ValueError, match="negative"):
        parse_session_gap(-1)


def test_user_features_can_use_existing_session_column(spark):
    rows = [
        (1, "view", timestamp_at(), 2.0, "a"),
        (1, "view", timestamp_at(), 4.0, "b"),
        (1, "view", timestamp_at(), None, None),
        (2, "view", timestamp_at(), None, None),
    ]
    events = make_df(spark, rows, f"{PRICED_EVENTS_SCHEMA}, visit string")
    assert collect_sorted_rows(build_user_features(events, session_column="visit")) == [
        (1, 3, 2, 1.5, 6, 3, 4),
        (2, 1, 0, None, 0, None, None),
    ]
