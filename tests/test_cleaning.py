import math
import re
from datetime import date, datetime

import pytest

from footfall import frames
from footfall.frames import EXPANSION_BLOCK
from footfall.operators.cleaning import (
    add_calendar_columns,
    clean,
    reconcile_row_counts,
    drop_duplicates_by_hash,
    find_removed_rows,
)
from footfall.plans.exports import cleaned_once
from footfall.plans.preparation import cleaning_audit
from footfall.sources.csv_fields import parse_fields
from tests.support import (
    PRICED_EVENTS_SCHEMA,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
)

QUANTITY_EVENTS_SCHEMA = f"{PRICED_EVENTS_SCHEMA}, quantity bigint"
VALID_ROWS = [
    (user, "view", timestamp_at(hours=user), 100.0 * user, user + 1)
    for user in range(5)
]
INVALID_ROWS = [
    (None, "view", timestamp_at(), 1.0, 1),
    (7, None, timestamp_at(), -1.0, 0),
    (7, "view", None, 1.0, 1),
    *[(8, "view", timestamp_at(), price, 0) for price in (-0.01, None, math.inf)],
    *[(9, "view", timestamp_at(), 1.0, quantity) for quantity in (0, -1, None)],
]


def test_clean_removes_duplicate_and_invalid_events(spark):
    events = make_df(
        spark,
        [
            *VALID_ROWS,
            *VALID_ROWS[:2],
            *INVALID_ROWS,
            (8, "view", timestamp_at(), math.nan, 1),
        ],
        QUANTITY_EVENTS_SCHEMA,
    )
    assert collect_sorted_rows(clean(events)) == VALID_ROWS
    assert collect_sorted_rows(clean(clean(events))) == VALID_ROWS


def test_deduplication_considers_columns_dropped_from_output(spark):
    string_pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    rows = [(1, "view", timestamp_at(), 2.0, *pair) for pair in string_pairs]
    events = make_df(
        spark, rows * 2, f"{PRICED_EVENTS_SCHEMA}, brand string, `the.code` string"
    )
    assert collect_sorted_rows(clean(events, keep=["price"])) == [
        (1, timestamp_at(), 2.0)
    ] * len(string_pairs)


def test_price_and_quantity_rules_are_skipped_when_columns_are_missing(spark):
    events = make_df(spark, INVALID_ROWS, QUANTITY_EVENTS_SCHEMA)
    assert collect_sorted_rows(clean(events.drop("quantity")), "user_id") == [(9,)]
    assert collect_sorted_rows(clean(events.drop("quantity", "price")), "user_id") == [
        (8,),
        (9,),
    ]


def test_nan_is_treated_as_null_in_key_and_non_key_columns(spark):
    rows = [
        (math.nan, "view", timestamp_at(), 1.0),
        (1.0, "view", timestamp_at(), math.nan),
        (1.0, "view", timestamp_at(), None),
    ]
    events = make_df(
        spark,
        rows,
        "user_id double, event_type string, timestamp timestamp_ntz, `net.value` double",
    )
    assert collect_sorted_rows(clean(events)) == [(1.0, "view", timestamp_at(), None)]


def test_removed_and_cleaned_rows_reconcile_with_input(spark):
    rows = [*VALID_ROWS, *VALID_ROWS[:2], *INVALID_ROWS, INVALID_ROWS[0]]
    events = make_df(spark, rows, QUANTITY_EVENTS_SCHEMA)
    removed_df = find_removed_rows(events)
    assert_same_rows(removed_df.drop("rule_name").union(clean(events)), rows)
    assert collect_sorted_rows(reconcile_row_counts(events, removed_df)) == [
        (1, "duplicate", 17, 3, 14),
        (2, "missing_key", 14, 3, 11),
        (3, "bad_price", 11, 3, 8),
        (4, "bad_quantity", 8, 3, 5),
    ]


def test_removed_rows_include_all_duplicates_across_expansion_blocks(spark):
    num_copies = 2 * EXPANSION_BLOCK + 2
    assert (
        find_removed_rows(
            make_df(spark, VALID_ROWS[:1] * num_copies, QUANTITY_EVENTS_SCHEMA)
        ).count()
        == num_copies - 1
    )


def test_audit_writes_removed_rows_idempotently(spark, small_dir, tmp_path):
    cleaning_audit(spark, small_dir, str(tmp_path))
    audit_df = cleaning_audit(spark, small_dir, str(tmp_path)).filter(
        "source_table = 'shop_events'"
    )
    written_counts = (
        spark.read.parquet(str(tmp_path / "removed_shop_events"))
        .groupBy("rule_name")
        .count()
    )
    assert collect_sorted_rows(written_counts) == collect_sorted_rows(
        audit_df, "rule_name", "rows_removed"
    )


def test_calendar_columns_use_monday_based_weekdays_and_iso_weeks(spark):
    events = make_df(
        spark,
        [
            (1, "view", datetime(2023, 1, 1, 23, 59)),
            (1, "view", datetime(2024, 12, 30, 10, 30)),
        ],
    )
    assert collect_sorted_rows(
        add_calendar_columns(events), "date", "hour", "day_of_week", "week", "month"
    ) == [
        (date(2023, 1, 1), 23, 6, 52, 1),
        (date(2024, 12, 30), 10, 0, 1, 12),
    ]


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_hash_deduplication_is_correct_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(frames, "MAX_FILTER_WORDS", filter_words)
    regular_rows = [(user, 1.0) for user in range(3, 200)]
    edge_case_rows = [
        (0, 0.0),
        (0, -0.0),
        (1, -0.0),
        (2, math.nan),
        (2, None),
        (None, None),
        (None, None),
    ]
    actual = collect_sorted_rows(
        drop_duplicates_by_hash(
            make_df(
                spark,
                [*edge_case_rows, *regular_rows, *regular_rows[::2]],
                "user_id bigint, price double",
            )
        )
    )
    assert repr(actual) == repr(
        [(0, 0.0), (1, 0.0), (2, None), *regular_rows, (None, None)]
    )


def test_export_cleaning_shuffles_only_candidate_duplicates(
    spark, stored_plans, logged
):
    rows = [
        (user, "view", "2024-01-01 00:00:00")
        for user in ("1", "1", "2", "junk", "junk")
    ]
    raw_df = make_df(spark, rows, "user_id string, event_type string, timestamp string")
    with cleaned_once(parse_fields(raw_df), "The export") as events:
        assert collect_sorted_rows(events) == [
            (1, "view", timestamp_at()),
            (2, "view", timestamp_at()),
        ]
    _, shuffle_input_plan = re.split(
        r"Exchange hashpartitioning\(user_id", "".join(stored_plans)
    )
    assert "LeftSemi" in shuffle_input_plan.split("Scan")[0]
    assert all(
        fragment in logged.text
        for fragment in (
            "5 records",
            "2 events after cleaning",
            "user_id has 2 unreadable",
        )
    )
