"""DuckDB reference queries for the anomaly jobs that do not fit a randomized model."""

from footfall.plans.inputs_sql import CHECKOUT_CTE, SESSIONIZED_CTE, SHOP_CTE

# Expects a `judged` CTE with a `value` column and the `mean` and `std` to compare it against.
OUTLIERS_CTE = """
outliers AS (
  SELECT *, if(value < mean, 'too_low', 'too_high') AS anomaly_type, abs(value - mean) / std AS deviation
  FROM judged WHERE std > 0 AND abs(value - mean) > 3 * std)"""

USER_ACTIVITY_FEATURES = f"""
WITH {SHOP_CTE}, {SESSIONIZED_CTE}
SELECT user_id, count(*) AS total_events, count(DISTINCT session_id) AS total_sessions,
       total_events / total_sessions AS events_per_session,
       sum(price) AS total_spending, avg(price) AS avg_spending, max(price) AS max_spending
FROM sessioned GROUP BY user_id"""

FRAUD_INDICATORS = f"""
WITH {SHOP_CTE}
SELECT user_id, count(*) AS total_events, count(DISTINCT event_type) AS event_types,
       count(*) FILTER (hour(event_time) < 6) / count(*) AS night_ratio, max(price) AS max_price,
       (SELECT avg(price) + 4 * stddev_samp(price) FROM log) AS price_threshold
FROM log GROUP BY user_id"""

SUSPICIOUS_USERS = f"""
SELECT user_id,
       concat_ws(', ', if(total_events > 100, 'high_frequency', NULL),
                 if(total_events > 20 AND event_types = 1, 'low_diversity', NULL),
                 if(night_ratio > 0.8, 'night_activity', NULL),
                 if(max_price > price_threshold, 'high_value_transaction', NULL)) AS flags,
       total_events, len(string_split(flags, ', '))::INT AS risk_score
FROM ({FRAUD_INDICATORS}) WHERE flags != ''"""

PRICE_ANOMALIES = f"""
WITH {SHOP_CTE},
judged AS (SELECT *, price AS value, avg(price) OVER () AS mean, stddev_samp(price) OVER () AS std FROM log), {OUTLIERS_CTE}
SELECT user_id, event_time, event_type, product_id, price, anomaly_type, deviation FROM outliers"""

REVENUE_OUTLIERS = f"""
WITH {CHECKOUT_CTE},
judged AS (
  SELECT *, revenue AS value, avg(revenue) OVER () AS mean, stddev_samp(revenue) OVER () AS std
  FROM log WHERE isfinite(revenue)), {OUTLIERS_CTE}
SELECT user_id, event_time, event_type, product_id, revenue, anomaly_type, deviation FROM outliers"""

CATEGORY_PRICE_OUTLIERS = f"""
WITH {SHOP_CTE},
judged AS (
  SELECT *, price AS value, avg(price) OVER w AS mean, stddev_samp(price) OVER w AS std
  FROM log WHERE category_id IS NOT NULL WINDOW w AS (PARTITION BY category_id)), {OUTLIERS_CTE}
SELECT category_id, user_id, event_time, product_id, price, mean AS category_mean, anomaly_type, deviation
FROM outliers"""
