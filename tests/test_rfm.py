from itertools import product

import numpy as np
import pandas as pd
import pytest

from footfall.operators import rfm
from tests.support import (
    EVENTS_SCHEMA,
    PRICED_EVENTS_SCHEMA,
    RFM_SCHEMA,
    timestamp_at,
    make_df,
    collect_sorted_rows,
)


def scores(spark, values, levels=5, **options):
    users = make_df(
        spark,
        [(user_id, value, value, float(value)) for user_id, value in enumerate(values)],
        RFM_SCHEMA,
    )
    scored = rfm.add_scores(users, rfm.fit_score_scales(users, levels), **options)
    _, recency, frequency, monetary = zip(
        *collect_sorted_rows(scored, "user_id", "r_score", "f_score", "m_score")
    )
    assert monetary == frequency
    return list(recency), list(frequency)


def test_monetary_sums_prices_of_all_event_types(spark):
    rows = [(1, "view", timestamp_at(days=day), 100.0 * (day + 1)) for day in range(3)]
    rows += [
        (2, "cart", timestamp_at(days=9), 150.0),
        (2, "purchase", timestamp_at(days=10), 250.0),
        (3, "view", timestamp_at(days=-365), 50.0),
    ]
    assert collect_sorted_rows(
        rfm.user_rfm(make_df(spark, rows, PRICED_EVENTS_SCHEMA))
    ) == [(1, 8, 3, 600), (2, 0, 2, 400), (3, 375, 1, 50)]


def test_recency_is_floored_elapsed_days(spark):
    events = make_df(
        spark,
        [
            (1, "view", timestamp_at(hours=23), 1.0),
            (2, "view", timestamp_at(hours=26), 1.0),
        ],
        PRICED_EVENTS_SCHEMA,
    )
    assert collect_sorted_rows(
        rfm.user_rfm(events, as_of=timestamp_at(hours=25)), "user_id", "recency"
    ) == [(1, 0), (2, -1)]


def test_revenue_takes_precedence_over_price(spark):
    events = make_df(
        spark,
        [
            (1, "view", timestamp_at(), 9.0, None),
            (2, "refund", timestamp_at(), 9.0, -4.5),
        ],
        f"{PRICED_EVENTS_SCHEMA}, revenue double",
    )
    assert collect_sorted_rows(rfm.user_rfm(events), "user_id", "monetary") == [
        (1, 0),
        (2, -4.5),
    ]


def test_keeps_only_buyers_when_monetary_columns_are_missing(spark):
    events = make_df(
        spark,
        [
            (1, "purchase", timestamp_at()),
            (1, "view", timestamp_at()),
            (2, "view", timestamp_at(days=3)),
        ],
        EVENTS_SCHEMA,
    )
    assert collect_sorted_rows(rfm.user_rfm(events)) == [(1, 3, 2, 1)]


def test_sums_small_amounts_without_precision_loss(spark):
    events = spark.range(1_000_001).selectExpr(
        "1 AS user_id",
        "TIMESTAMP_NTZ '2024-01-01' AS timestamp",
        "IF(id = 0, 1e12, 0.07D) AS price",
    )
    assert collect_sorted_rows(rfm.user_rfm(events), "monetary") == [(1e12 + 70_000,)]


def test_quantile_bins_are_right_closed(spark):
    assert scores(spark, range(1, 11)) == (
        [5, 5, 4, 4, 3, 3, 2, 2, 1, 1],
        [1, 1, 2, 2, 3, 3, 4, 4, 5, 5],
    )
    assert scores(spark, range(6))[1] == [1, 1, 2, 3, 4, 5]


def test_duplicate_bin_edges_fall_back_to_ascending_rank_even_for_recency(spark):
    values = [1] * 8 + [2, 3]
    assert scores(spark, values) == ([1] * 8 + [3, 5],) * 2
    assert scores(spark, values, consistent_recency=True)[0] == [5] * 8 + [3, 1]


@pytest.mark.parametrize("users", [1, 4])
def test_constant_metric_gets_middle_score(spark, users):
    assert scores(spark, [7] * users) == ([3] * users,) * 2


@pytest.mark.parametrize(
    ("users", "spread", "levels"),
    [(2, 9, 5), (14, 9, 5), (33, 6, 4), (200, 7, 5), (200, 999, 8), (60, 3, 4)],
)
def test_scores_match_pandas(spark, as_if_large, users, spread, levels):
    values = pd.Series(np.random.default_rng(users).integers(0, spread, users))
    if values.quantile(np.linspace(0, 1, levels + 1)).is_unique:
        expected_frequency = pd.qcut(values, levels, labels=False) + 1
        expected_recency = levels + 1 - expected_frequency
    else:
        expected_frequency = (
            (values.rank(method="dense") - 1) * (levels - 1) / (values.nunique() - 1)
        ).round() + 1
        scaled_desc_rank = (
            (values.rank(method="dense", ascending=False) - 1)
            * (levels - 1)
            / (values.nunique() - 1)
        )
        expected_recency = levels - scaled_desc_rank.round()
    assert scores(spark, values.tolist(), levels) == (
        expected_recency.tolist(),
        expected_frequency.tolist(),
    )


def test_every_score_combination_maps_to_a_segment(spark):
    scored = make_df(
        spark, product(range(1, 6), repeat=3), "r_score int, f_score int, m_score int"
    )
    segments = {row[:3]: row[3] for row in collect_sorted_rows(rfm.add_segment(scored))}
    assert set(segments.values()) == set(rfm.SEGMENT_RULES)
    examples = [
        (4, 4, 4),
        (5, 5, 3),
        (3, 3, 1),
        (4, 2, 5),
        (2, 3, 5),
        (3, 2, 5),
        (2, 2, 4),
        (2, 2, 3),
    ]
    assert [segments[example] for example in examples] == list(rfm.SEGMENT_RULES)
    assert rfm.count_users_by_segment(rfm.add_segment(scored)).first() == (
        "Loyal Customers",
        42,
    )
