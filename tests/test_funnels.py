import random

import pytest

from footfall.operators import funnels
from tests.support import (
    EVENTS_SCHEMA,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
)


def make_funnel_events_df(spark, *journeys):
    rows = [
        (user, event_type, timestamp_at(hours=hour))
        for user, journey in enumerate(journeys)
        for hour, event_type in enumerate(journey.split())
    ]
    return make_df(spark, rows)


def rates(funnel_df):
    return [
        row[1:]
        for row in collect_sorted_rows(
            funnel_df, "step_number", "users", "conversion_rate", "drop_off_rate"
        )
    ]


def test_funnel_counts_rates_and_drop_offs(spark):
    funnel_df = funnels.funnel(make_funnel_events_df(spark, *["view cart"] * 4, "view"))
    assert rates(funnel_df) == [(5, 100, 0), (4, 80, 20), (0, 0, 100)]
    assert collect_sorted_rows(funnels.find_drop_offs(funnel_df)) == [
        ("cart", 2, 20, "Medium"),
        ("purchase", 3, 100, "High"),
    ]
    assert collect_sorted_rows(
        funnels.find_drop_offs(funnel_df, threshold=20.01), "step"
    ) == [("purchase",)]


def test_step_requires_all_previous_steps(spark):
    events = make_funnel_events_df(
        spark, "view cart purchase", "view cart remove", "view cart", "cart purchase"
    )
    funnel_df = funnels.funnel(events, ["view", "cart", "purchase", "remove"])
    assert rates(funnel_df) == [
        (3, 100, 0),
        (3, 100, 0),
        (1, 33.33, 66.67),
        (0, 0, 100),
    ]


def test_rates_round_half_to_even(spark):
    funnel_df = funnels.funnel(
        make_funnel_events_df(spark, "view cart", *["view"] * 31), ["view", "cart"]
    )
    assert rates(funnel_df)[1] == (1, 3.12, 96.88)


def test_only_ordered_funnel_enforces_event_order(spark):
    events = make_funnel_events_df(spark, "purchase view")
    steps = ["view", "purchase"]
    assert rates(funnels.funnel(events, steps))[1] == (1, 100, 0)
    assert collect_sorted_rows(funnels.compute_ordered_funnel(events, steps)) == [
        ("purchase", 2, 1, 0),
        ("view", 1, 1, 1),
    ]
    assert collect_sorted_rows(funnels.compute_conversion_times(events, steps)) == [
        (0, -1.0)
    ]


def test_ordered_funnel_matches_brute_force(spark, as_if_large):
    rng = random.Random(8)
    steps = ["a", "b", "a", "c"]
    rows = [
        (
            rng.randrange(120),
            rng.choice("abc"),
            timestamp_at(minutes=10 * rng.randrange(16)),
        )
        for _ in range(700)
    ]
    expected = [0] * len(steps)
    for user in range(120):
        last_step_time = timestamp_at()
        for step_index, step in enumerate(steps):
            last_step_time = min(
                (
                    timestamp
                    for event_user, event_type, timestamp in rows
                    if (event_user, event_type) == (user, step)
                    and timestamp >= last_step_time
                ),
                default=None,
            )
            if last_step_time is None:
                break
            expected[step_index] += 1
    actual = collect_sorted_rows(
        funnels.compute_ordered_funnel(make_df(spark, rows), steps),
        "step_number",
        "users_in_order",
    )
    assert actual == list(enumerate(expected, start=1))


def test_steps_must_share_a_segment_and_null_segment_has_no_users(spark):
    events = make_df(
        spark,
        [
            (1, "view", timestamp_at(), "A"),
            (1, "cart", timestamp_at(), "B"),
            (1, "view", timestamp_at(), None),
        ],
        f"{EVENTS_SCHEMA}, shop string",
    )
    funnels_by_shop = funnels.funnel_by_segment(events, "shop", ["view", "cart"])
    assert [
        user_count
        for *_, user_count in collect_sorted_rows(
            funnels_by_shop, "segment", "step_number", "users"
        )
    ] == [1, 0, 0, 0, 0, 0]


def test_overall_conversion_is_zero_with_fewer_than_three_steps(spark):
    events = make_funnel_events_df(spark, "view cart purchase", "view", "view", "view")
    assert collect_sorted_rows(
        funnels.compute_overall_conversion(funnels.funnel(events))
    ) == [(3, 4, 1, 25.0)]
    assert collect_sorted_rows(
        funnels.compute_overall_conversion(funnels.funnel(events, ["view", "cart"]))
    ) == [(2, 4, 1, 0.0)]


def test_conversion_time_summary(spark):
    def summarize(*journeys):
        return funnels.summarize_conversion_times(
            funnels.compute_conversion_times(make_funnel_events_df(spark, *journeys))
        )

    assert_same_rows(
        summarize("view purchase", "view view purchase cart purchase"),
        [(2.5, 2.5, 1, 4, 4.5**0.5)],
    )
    assert collect_sorted_rows(summarize("view purchase")) == [(1, 1, 1, 1, None)]
    assert collect_sorted_rows(summarize("view cart")) == []


def test_funnel_supports_max_steps_and_rejects_invalid_step_counts(spark):
    steps = [f"s{n}" for n in range(funnels.MAX_STEPS)]
    assert rates(
        funnels.funnel(
            make_funnel_events_df(spark, " ".join(steps), " ".join(steps[:-1])), steps
        )
    )[-1] == (1, 50, 50)
    for invalid_steps in ([], [*steps, "more"]):
        with pytest.raises(ValueError, match="steps"):
            funnels.step_measures(invalid_steps)
