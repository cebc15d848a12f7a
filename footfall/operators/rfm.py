"""Per-user recency, frequency and monetary value (RFM) metrics, scoring and segmentation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lead,
    lit,
    when,
)

from footfall.frames import global_max
from footfall.functions.numbers import from_cents
from footfall.functions.timestamps import (
    month_start,
    timestamp_literal,
    whole_days_between,
)
from footfall.operators.distribution import unpivot_metrics, value_distribution
from footfall.operators.measures import (
    Measures,
    sum_cents_measure,
    count_measure,
    last_time,
    aggregate_measures,
)

RFM_METRICS = ("recency", "frequency", "monetary")
SCORE_LEVELS = 5

# Segment conditions in priority order. A user is assigned to the first matching segment.
SEGMENT_RULES = {
    "Champions": "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    "Loyal Customers": "f_score >= 4",
    "Potential Loyalists": "r_score >= 3 AND f_score >= 3",
    "New Customers": "r_score >= 4",
    "At Risk": "f_score = 3",
    "About to Sleep": "r_score = 3",
    "Can't Lose Them": "m_score >= 4",
    "Hibernating": "true",
}


def build_rfm_measures(columns: Sequence[str]) -> Measures:
    """Build the RFM measures. Monetary value uses ``revenue`` if present, else ``price``, else the purchase count."""
    measures = {"last_seen": last_time(), "frequency": count_measure()}
    for amount_col in ("revenue", "price"):
        if amount_col in columns:
            return {**measures, "value_cents": sum_cents_measure(col(amount_col))}
    return {**measures, "purchases": count_measure(col("event_type") == "purchase")}


def user_rfm(
    events: DataFrame, as_of: datetime | None = None, measures: Measures | None = None
) -> DataFrame:
    """Return one row per user with ``recency``, ``frequency``, ``monetary`` and any additional ``measures``.

    Recency is whole days from the user's last event to ``as_of``, by default the latest event overall. All event
    types count. If monetary value falls back to the purchase count, users without purchases are excluded.
    """
    measures = measures or {}
    users = aggregate_measures(
        events, ["user_id"], {**build_rfm_measures(events.columns), **measures}
    )
    return compute_rfm_from_totals(users, as_of).select(
        "user_id", *RFM_METRICS, *measures
    )


def compute_rfm_from_totals(
    users: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Add ``recency`` and ``monetary`` to per-user rows aggregated with ``build_rfm_measures``."""
    reference_time = (
        global_max(users, "last_seen") if as_of is None else timestamp_literal(as_of)
    )
    with_recency = users.withColumn(
        "recency", whole_days_between(col("last_seen"), reference_time)
    )
    if "value_cents" in users.columns:
        return with_recency.withColumn("monetary", from_cents(col("value_cents")))
    return with_recency.filter("purchases > 0").withColumn("monetary", col("purchases"))


def compute_monthly_running_totals(events: DataFrame) -> DataFrame:
    """Compute each user's cumulative RFM measures at the end of every month in which they were active.

    A row is valid for month starts from ``valid_from`` (inclusive) to ``valid_until`` (exclusive).
    """
    measures = build_rfm_measures(events.columns)
    monthly_totals = aggregate_measures(
        events,
        ["user_id", add_months(month_start("timestamp"), 1).alias("valid_from")],
        measures,
    )
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    running_totals = {
        name: measure.combine(name).over(user_window)
        for name, measure in measures.items()
    }
    return monthly_totals.withColumns(
        {**running_totals, "valid_until": lead("valid_from").over(user_window)}
    )


@dataclass(frozen=True)
class ScoreScale:
    """Mapping from one metric's values to scores.

    ``bands`` holds (lower bound, score) pairs in ascending order of value. ``by_rank`` is true if ties produced
    duplicate quantile edges, in which case scores are based on the rank of the distinct values.
    """

    bands: tuple[tuple[float, int], ...]
    levels: int
    by_rank: bool

    def score(self, value: Column) -> Column:
        matches = [
            when(value >= lower_bound, score)
            for lower_bound, score in reversed(self.bands)
        ]
        return coalesce(*matches, lit(None).cast("int"))


def fit_score_scales(
    rfm: DataFrame, levels: int = SCORE_LEVELS
) -> dict[str, ScoreScale]:
    """Compute the exact score bands of each metric. Only the bands, a few rows, are collected to the driver.

    A value scores 1 plus the number of interpolated quantile edges strictly below it, and recency is scored
    in reverse. If edges coincide, the metric's distinct values are spread evenly over the scores instead.
    """
    if levels < 2:
        raise ValueError(f"Scores need at least 2 levels, not {levels}")
    max_band = levels - 1
    # Edge i lies at the zero-based sorted position (n_total - 1) * i / levels. Comparing positions as integers
    # avoids the floating-point error of interpolated values.
    ranked = value_distribution(
        unpivot_metrics(rfm, RFM_METRICS), ["metric"]
    ).selectExpr(
        "*",
        f"IF(n_below = 0, 0, (n_below * {levels} - 1) div (n_total - 1) + 1) AS next_edge",
        "IF(metric = 'recency', distinct_values - value_rank, value_rank - 1) AS rank_steps",
    )
    scored = ranked.selectExpr(
        "metric",
        "value",
        f"(n_below + n - 1) * {levels} >= (n_total - 1) * (next_edge + 1) AS holds_two_edges",
        "greatest(next_edge - 1, 0) AS quantile_band",
        f"int(coalesce(rint(try_divide({max_band} * rank_steps, distinct_values - 1)), {levels // 2})) AS rank_band",
    )
    bands = (
        scored.groupBy("metric", "quantile_band", "rank_band")
        .agg(F.min("value").alias("lowest"), bool_or("holds_two_edges").alias("tied"))
        .collect()
    )

    def build_scale(metric: str) -> ScoreScale:
        rows = sorted(
            (row for row in bands if row.metric == metric), key=lambda row: row.lowest
        )
        by_rank = any(row.tied for row in rows)
        lower_bounds = {}
        for row in rows:
            band = row.rank_band if by_rank else row.quantile_band
            lower_bounds.setdefault(
                levels - band if metric == "recency" else band + 1, row.lowest
            )
        return ScoreScale(
            tuple((lower_bound, score) for score, lower_bound in lower_bounds.items()),
            levels,
            by_rank,
        )

    return {metric: build_scale(metric) for metric in RFM_METRICS}


def recency_score(scale: ScoreScale, consistent: bool = False) -> Column:
    """Score ``recency``. Rank-based scales score the least recent users highest, unless ``consistent`` inverts them."""
    score = scale.score(col("recency"))
    return scale.levels + 1 - score if consistent and scale.by_rank else score


def add_scores(
    rfm: DataFrame,
    scales: Mapping[str, ScoreScale] | None = None,
    consistent_recency: bool = False,
) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score`` and their concatenation, ``rfm_score``.

    If ``scales`` is omitted, the scales are fitted on ``rfm``, which is then read twice and should be materialized.
    """
    scales = scales or fit_score_scales(rfm)
    scored = rfm.withColumns(
        {
            "r_score": recency_score(scales["recency"], consistent_recency),
            "f_score": scales["frequency"].score(col("frequency")),
            "m_score": scales["monetary"].score(col("monetary")),
        }
    )
    return scored.withColumn(
        "rfm_score", concat_ws("", "r_score", "f_score", "m_score")
    )


def add_segment(scored: DataFrame) -> DataFrame:
    """Add each user's ``segment`` based on their RFM scores."""
    matches = [when(expr(rule), name) for name, rule in SEGMENT_RULES.items()]
    return scored.withColumn("segment", coalesce(*matches))


def count_users_by_segment(segmented: DataFrame) -> DataFrame:
    """Users per segment, largest first."""
    return (
        segmented.groupBy("segment")
        .agg(count("*").alias("users"))
        .orderBy(desc("users"), "segment")
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's user count and mean recency, frequency and monetary value."""
    means = [avg(metric).alias(f"avg_{metric}") for metric in RFM_METRICS]
    return segmented.groupBy("segment").agg(count("*").alias("users"), *means)
