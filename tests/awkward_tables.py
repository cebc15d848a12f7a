"""Small shop tables covering edge cases. All rows are synthetic, and many are intentionally invalid."""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from footfall.sources.tables import SHOP_EVENT_SCHEMA
from tests.support import make_arrow_table, timestamp_at

EDGE_CASE_STRINGS = [
    "",
    " ",
    " x ",
    "NA",
    "null",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    '"',
    "#",
    "é",
    "é",
]

# This local time doesn't exist in New York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def make_event(
    user_id, event_type, event_time, price=10.0, brand="acme", category=1, product_id=1
):
    return (
        event_time,
        event_type,
        product_id,
        category,
        None,
        brand,
        price,
        user_id,
        "visit",
    )


SHOP_EVENTS = [
    # Tied timestamps, a gap of exactly 30 minutes, and a gap one microsecond longer.
    make_event(1, "view", timestamp_at(hours=10)),
    make_event(1, "view", timestamp_at(hours=10)),
    make_event(1, "cart", timestamp_at(hours=10)),
    make_event(1, "purchase", timestamp_at(hours=10, minutes=30), 0.1),
    make_event(1, "purchase", timestamp_at(hours=11, microseconds=1), 0.2),
    # Funnel steps in reverse order, across a year boundary.
    make_event(2, "purchase", timestamp_at(minutes=-10), 0.0),
    make_event(2, "cart", timestamp_at(minutes=-5), brand=None),
    make_event(2, "view", timestamp_at(minutes=5), category=None),
    make_event(3, "view", DST_GAP_TIMESTAMP),
    make_event(3, "cart", datetime(2024, 3, 10, 3, 10), 1.004),
    make_event(3, "View", datetime(2024, 7, 1)),
    make_event(-4, "", datetime(2024, 8, 31, 23, 59, 59, 999999), 5000.0),
    *[
        make_event(5, "view", timestamp_at(days=9, seconds=45 * n), 0.1, category=2)
        for n in range(101)
    ],
    *[
        make_event(6 + n, "wishlist", timestamp_at(days=3 * n, hours=n), 3.5 * n, text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ],
    *[
        make_event(30, "view", timestamp_at(days=1), price)
        for price in (None, math.nan, math.inf, -math.inf, -1.0)
    ],
    make_event(None, "view", timestamp_at()),
    make_event(31, None, timestamp_at()),
    make_event(32, "view", None),
    *[(None,) * 9] * 3,
]

DELIVERIES = [
    (date(2025, 1, 8), *make_event(1, "view", timestamp_at(hours=10))),
    (date(2025, 1, 8), *make_event(1, "view", timestamp_at(hours=10, minutes=45))),
    (date(2025, 1, 8), *make_event(2, "cart", timestamp_at(minutes=-5), brand=None)),
    (date(2025, 1, 8), *make_event(40, "view", datetime(2025, 1, 2), 9000.0)),
    (date(2025, 1, 15), *make_event(41, "view", None)),
    (date(2025, 1, 22), *make_event(40, "view", datetime(2025, 1, 2), 9000.0)),
    (
        date(2025, 1, 22),
        *make_event(40, "view", datetime(2025, 1, 2), 9000.0, brand="other"),
    ),
    (date(2025, 1, 22), *make_event(-4, "cart", datetime(2023, 10, 5))),
    (date(2025, 1, 22), *make_event(5, "view", timestamp_at(days=9, seconds=1))),
]

CHECKOUT_EVENTS = [
    (1, "purchase", timestamp_at(), 1, 10.0, 1, 10.0, "web"),
    (1, "refund", timestamp_at(days=70), 1, 10.0, 1, -25.5, None),
    (2, "purchase", timestamp_at(days=40), None, 0.0, 2, math.nan, "app"),
    (2, "purchase", timestamp_at(days=40), None, 0.0, 2, None, "app"),
    (3, "purchase", datetime(2025, 1, 1, 0, 0, 1), 1, 5.0, 1, math.inf, "Web"),
    *[
        (4, "cart", timestamp_at(), 1, 5.0, quantity, None, "web")
        for quantity in (0, -1, None, None)
    ],
    (None, "cart", timestamp_at(), 1, -5.0, 0, None, "web"),
    (5, "cart", timestamp_at(), 1, math.nan, 0, None, "web"),
]

TIMESTAMP_STRINGS = [
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00Z",
    "2024-01-01T00:10:00.1234567+05:30",
    "2024-01-01 23:50:00-00:30",
    "2024-02-29 12:00:00.5 UTC",
    "2023-02-29 12:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-01-01",
    " 2024-01-01 10:00:00",
    "2024-01-01 10:00:00\n",
    "2024-01-01 10:00:00 CET",
    "now",
    "",
    None,
]

APP_EVENTS = [
    *[
        (n % 4, "purchase" if n % 3 else "view", 1_704_103_200 * 10**9 + n, text, None)
        for n, text in enumerate(TIMESTAMP_STRINGS)
    ],
    *[(7, "purchase", nanos, None, "watch") for nanos in (-1, -1, -2, -1000, None)],
    (8, "view", 1_704_903_200 * 10**9, None, None),
    (None, "purchase", 5, None, None),
]

ORDERS = [
    (n, n % 7 or None, "O", 10.0 * (n % 5) - 5, timestamp_at(days=n * n))
    for n in range(25)
]

EVENT_TABLES = {
    "shop_events": (SHOP_EVENTS, SHOP_EVENT_SCHEMA),
    "event_deliveries": (DELIVERIES, f"delivered_on date, {SHOP_EVENT_SCHEMA}"),
    "checkout_events": (
        CHECKOUT_EVENTS,
        "user_id bigint, event_type string, event_time timestamp_ntz, product_id bigint, price double, "
        "quantity bigint, revenue double, channel string",
    ),
    "app_events": (
        APP_EVENTS,
        "uid bigint, event_name string, ts_nanos bigint, client_time string, platform string",
    ),
    "orders": (
        ORDERS,
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz",
    ),
}

OTHER_TABLES = {
    "registrations": (
        [
            (1, timestamp_at(days=45)),
            (2, timestamp_at()),
            (3, None),
            (99, timestamp_at()),
        ],
        "user_id bigint, registered_at timestamp_ntz",
    ),
    "panel_members": (
        [
            (1, "few"),
            (1, "few"),
            (5, "few"),
            (99, "few"),
            (99, "absent"),
            (None, "blank"),
            (2, None),
        ],
        "user_id bigint, panel_name string",
    ),
    "funnel_specs": (
        [
            ("unset", None),
            ("empty", []),
            ("single", ["view"]),
            ("repeat", ["view", "cart", "view"]),
            ("hole", ["view", None, "cart"]),
            ("unknown", ["coupon", "view", "cart"]),
            ("blank", ["", ""]),
        ],
        "funnel_name string, step_types array<string>",
    ),
}


def write_tables(output_dir: Path, with_events: bool = True) -> str:
    for name, (rows, schema) in {**EVENT_TABLES, **OTHER_TABLES}.items():
        output_rows = rows if with_events or name in OTHER_TABLES else []
        pq.write_table(
            make_arrow_table(output_rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
