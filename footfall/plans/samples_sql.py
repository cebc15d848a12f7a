"""DuckDB reference queries for the sample validation jobs."""

from footfall.plans.anomalies_sql import USER_ACTIVITY_FEATURES
from footfall.plans.inputs_sql import (
    CLEAN_DELIVERED_EVENTS,
    CLEAN_SHOP_EVENTS,
    round_half_even_sql,
    rounded_percent_sql,
)
from footfall.plans.segments_sql import RFM_METRICS

# Requires the CTE `sides(name, metric, value, sampled)`.
_KS_TESTS_CTE = f"""
steps AS (
  SELECT name, metric, count(value) FILTER (sampled) OVER whole AS sample_size,
         count(value) FILTER (NOT sampled) OVER whole AS full_size,
         abs(count(value) FILTER (sampled) OVER so_far / nullif(sample_size, 0)
             - count(value) FILTER (NOT sampled) OVER so_far / nullif(full_size, 0)) AS gap
  FROM sides WINDOW whole AS (PARTITION BY name, metric), so_far AS (PARTITION BY name, metric ORDER BY value)),
widest AS (
  SELECT name, metric, sample_size, full_size, coalesce(max(gap), 0) AS d,
         d * sqrt(sample_size * full_size / greatest(sample_size + full_size, 1)) AS x
  FROM steps GROUP BY name, metric, sample_size, full_size),
tails AS (
  SELECT *, if(x < 0.05, 1, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 200)])) AS p
  FROM widest),
tests AS (
  SELECT name, metric, sample_size, full_size, {round_half_even_sql("d", 6)} AS ks_statistic, round(p, 6) AS p_value,
         p > 0.05 AS is_representative,
         CASE WHEN sample_size * full_size = 0 THEN 'Insufficient data' WHEN p > 0.05 THEN 'REPRESENTATIVE'
              ELSE 'NOT REPRESENTATIVE' END AS verdict
  FROM tails)"""


def _panel_comparison_cte(users_sql: str, metrics: list[str]) -> str:
    return f"""
users AS ({users_sql}),
members AS (SELECT DISTINCT panel_name AS name, user_id FROM panel_members WHERE panel_name IS NOT NULL),
people AS (
  SELECT *, true AS sampled FROM members LEFT JOIN users USING (user_id)
  UNION ALL BY NAME SELECT *, unnest((SELECT list(DISTINCT name) FROM members)) AS name, false AS sampled FROM users),
sides AS (
  SELECT name, sampled, unnest({metrics}) AS metric, unnest([{", ".join(metrics)}]::DOUBLE[]) AS value FROM people)"""


_RFM_COMPARISON_CTE = _panel_comparison_cte(
    RFM_METRICS, ["recency", "frequency", "monetary"]
)

PRICE_DISTRIBUTION_TESTS = f"""
WITH sides AS (
  SELECT event_type AS name, 'price' AS metric, price AS value, false AS sampled FROM ({CLEAN_SHOP_EVENTS})
  UNION ALL SELECT event_type, 'price', price, true FROM ({CLEAN_DELIVERED_EVENTS})), {_KS_TESTS_CTE}
SELECT name AS event_type, full_size AS history_size, sample_size AS delivery_size, ks_statistic, p_value,
       is_representative
FROM tests WHERE sample_size > 0 AND full_size > 0"""

SAMPLE_DRIFT = f"""
WITH {_RFM_COMPARISON_CTE},
figures AS (
  SELECT name, metric, avg(value) FILTER (NOT sampled) AS mean, avg(value) FILTER (sampled) AS own_mean,
         median(value) FILTER (NOT sampled) AS middle, median(value) FILTER (sampled) AS own_middle
  FROM sides GROUP BY name, metric)
SELECT name AS panel_name, metric, {round_half_even_sql("mean")} AS full_mean, {round_half_even_sql("own_mean")} AS sample_mean,
       {round_half_even_sql("middle")} AS full_median, {round_half_even_sql("own_middle")} AS sample_median,
       {round_half_even_sql("abs(own_mean - mean) * if(mean = 0, 0, 100 / mean)")} AS mean_diff_pct,
       {round_half_even_sql("abs(own_middle - middle) * if(middle = 0, 0, 100 / middle)")} AS median_diff_pct
FROM figures"""

RFM_SAMPLE_REPORT = f"""
WITH {_RFM_COMPARISON_CTE}, {_KS_TESTS_CTE}
SELECT name AS panel_name, metric, sample_size, full_size,
       {rounded_percent_sql("sample_size", "full_size")} AS sample_rate_pct,
       ks_statistic, p_value, is_representative, verdict,
       bool_and(is_representative) OVER (PARTITION BY name) AS all_representative
FROM tests"""

ACTIVITY_SAMPLE_REPORT = f"""
WITH {_panel_comparison_cte(USER_ACTIVITY_FEATURES, ["total_events", "total_sessions", "events_per_session"])}, {_KS_TESTS_CTE}
SELECT * RENAME (name AS panel_name, metric AS feature) FROM tests WHERE sample_size > 0"""
