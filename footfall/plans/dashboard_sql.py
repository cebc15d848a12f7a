"""DuckDB reference queries for the dashboard jobs that do not involve a randomized fit."""

from footfall.plans.anomalies_sql import PRICE_ANOMALIES, SUSPICIOUS_USERS
from footfall.plans.volume_sql import TRAILING_VOLUME_ANOMALIES

TOP_ANOMALIES = f"""
WITH found AS (
  SELECT 'user' AS kind, user_id, NULL::TIMESTAMP AS event_time, risk_score::DOUBLE AS score FROM ({SUSPICIOUS_USERS})
  UNION ALL SELECT 'price', user_id, event_time, deviation FROM ({PRICE_ANOMALIES})
  UNION ALL SELECT 'day', NULL, bucket, deviation FROM ({TRAILING_VOLUME_ANOMALIES})
            WHERE grain = 'day' AND deviation IS NOT NULL)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY round(score, 9) DESC, user_id, event_time)::INT AS position,
       user_id, event_time, score
FROM found QUALIFY position <= 5"""
