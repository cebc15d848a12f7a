from datetime import UTC, date, datetime

import pytest

from footfall.sources.schema import (
    MissingColumnsError,
    normalize_columns,
    parse_event_time,
    require_columns,
    build_schema_report,
)
from tests.awkward_tables import DST_GAP_TIMESTAMP
from tests.support import timestamp_at, make_df, collect_sorted_rows


def test_aliases_match_lower_cased_names_only(spark):
    events = make_df(
        spark,
        [],
        "Event_Time string, USER_SESSION string, Uid bigint, platform string, Brand string",
    )
    renamed = normalize_columns(
        events, {"uid": "user_id", "PLATFORM": "device", "user_session": "visit"}
    )
    assert renamed.columns == ["timestamp", "visit", "user_id", "platform", "Brand"]


@pytest.mark.parametrize(
    ("kind", "value", "unit", "expected"),
    [
        ("string", "2024-01-01 00:00:04 UTC", "ns", timestamp_at(seconds=4)),
        ("string", "2024-01-01T03:00:04+03:00", "ns", timestamp_at(seconds=4)),
        (
            "string",
            "2024-01-01 00:00:00.9999999",
            "ns",
            timestamp_at(microseconds=999_999),
        ),
        ("string", "2024-02-30 00:00:00", "ns", None),
        ("bigint", 1_704_067_200_000_001_999, "ns", timestamp_at(microseconds=1)),
        ("bigint", -1, "ns", datetime(1969, 12, 31, 23, 59, 59, 999_999)),
        ("bigint", 1_704_067_200_250, "ms", timestamp_at(seconds=0.25)),
        ("double", 1_704_067_200.5, "s", timestamp_at(seconds=0.5)),
        ("double", float("nan"), "s", None),
        ("date", date(2024, 1, 1), "ns", timestamp_at()),
        ("timestamp", DST_GAP_TIMESTAMP.replace(tzinfo=UTC), "ns", DST_GAP_TIMESTAMP),
    ],
)
def test_parses_supported_time_types_to_utc(spark, kind, value, unit, expected):
    parsed = parse_event_time(
        make_df(spark, [(value,)], f"timestamp {kind}"), epoch_unit=unit
    )
    assert parsed.dtypes == [("timestamp", "timestamp_ntz")]
    assert collect_sorted_rows(parsed) == [(expected,)]


def test_parse_event_time_is_noop_without_timestamp_column(spark):
    events = make_df(spark, [(1,)], "user_id bigint")
    assert parse_event_time(events) is events


def test_required_columns_are_case_sensitive(spark):
    events = make_df(
        spark,
        [(1, None, timestamp_at()), (2, "view", timestamp_at())],
        "User_ID bigint, event_type string, timestamp timestamp_ntz",
    )
    with pytest.raises(MissingColumnsError, match=r"\['user_id'\].*'User_ID'"):
        require_columns(events)
    assert collect_sorted_rows(build_schema_report(events)) == [
        ("event_type", True, 1),
        ("timestamp", True, 0),
        ("user_id", False, 2),
    ]
