"""Batch DuckDB SQL for the expected streaming output once all events have been processed."""

from footfall.plans.anomalies_sql import OUTLIERS_CTE
from footfall.plans.clusters_sql import ASSIGNED_CTE
from footfall.plans.inputs_sql import CALENDAR_COLUMNS, CLEAN_DELIVERED_EVENTS, SHOP_CTE
from footfall.plans.sessions_sql import SESSION_SUMMARY
from footfall.plans.volume_sql import TRAILING_BANDS_CTE, volume_series_sql

DATED_DELIVERED_EVENTS = f"SELECT *, {CALENDAR_COLUMNS} FROM ({CLEAN_DELIVERED_EVENTS})"

SESSIONS = (
    f"SELECT user_id, session_start, session_end, events FROM ({SESSION_SUMMARY})"
)

HOURLY_VOLUME = f"""
WITH {SHOP_CTE}, series AS {volume_series_sql("hour", "'all'")}, {TRAILING_BANDS_CTE}
SELECT bucket AS hour_start, events, is_anomaly FROM judged"""

PRICE_ALERTS = f"""
WITH {SHOP_CTE},
judged AS (
  SELECT *, price AS value, (SELECT avg(price) FROM log) AS mean, (SELECT stddev_samp(price) FROM log) AS std
  FROM ({CLEAN_DELIVERED_EVENTS})), {OUTLIERS_CTE}
SELECT user_id, event_time, event_type, product_id, price, anomaly_type, deviation FROM outliers"""

USER_CLUSTERS = f"WITH {ASSIGNED_CTE} SELECT * EXCLUDE (distance) FROM assigned"
