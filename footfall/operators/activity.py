"""Per-user activity and spending features for anomaly detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.operators.measures import Measure, sum_cents_measure, count_measure
from footfall.operators.sessions import DEFAULT_GAP, aggregate_user_sessions

ACTIVITY_FEATURES = ("total_events", "total_sessions", "events_per_session")
SPENDING_FEATURES = ("total_spending", "avg_spending", "max_spending")

EVENTS_PER_SESSION = "try_divide(total_events, total_sessions) AS events_per_session"


def build_user_features(
    events: DataFrame, gap: timedelta = DEFAULT_GAP, session_column: str | None = None
) -> DataFrame:
    """Return one row per user with activity features, plus spending features if there is a ``price`` column.

    Spending includes all event types. Events are sessionized by inactivity ``gap`` unless ``session_column``
    provides session IDs.
    """
    features = ["total_events", "total_sessions", EVENTS_PER_SESSION]
    measures = {}
    if "price" in events.columns:
        price = col("price")
        measures = {
            "_cents": sum_cents_measure(price),
            "_priced": count_measure(price.isNotNull()),
            "_top": Measure(price, F.max),
        }
        features += [
            "coalesce(_cents / 100, 0) AS total_spending",
            "try_divide(_cents, _priced * 100) AS avg_spending",
            "double(_top) AS max_spending",
        ]
    return aggregate_user_sessions(events, gap, measures, session_column).selectExpr(
        "user_id", *features
    )
