"""DuckDB reference queries for the delivery jobs, written as full recomputations over all events."""

from footfall.plans.cohorts_sql import FIRST_EVENT_RETENTION_CTE, RETENTION_CELLS
from footfall.plans.inputs_sql import (
    RFM_CTE,
    SESSIONIZED_CTE,
    SHOP_AND_DELIVERIES_CTE,
    VALID_EVENT_PREDICATE,
    rounded_percent_sql,
)
from footfall.plans.segments_sql import RFM_METRICS
from footfall.plans.sessions_sql import SESSION_SUMMARY

MERGED_EVENTS = f"""
SELECT * EXCLUDE (delivered_on), if(bool_or(delivered_on IS NULL), NULL, min(delivered_on)) AS first_delivered_on
FROM (FROM shop_events UNION ALL BY NAME FROM event_deliveries) WHERE {VALID_EVENT_PREDICATE} GROUP BY ALL"""

MONTHS_OF_MERGED_EVENTS = f"""
SELECT strftime(event_time, '%Y-%m') AS month, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT [first_delivered_on]) AS batches, min(event_time) AS first_time, max(event_time) AS last_time,
       sum(price) AS total_price
FROM ({MERGED_EVENTS}) GROUP BY month"""

UPDATED_USER_RFM = f"""
WITH {SHOP_AND_DELIVERIES_CTE}, {RFM_CTE},
seen AS (SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen FROM log GROUP BY user_id)
SELECT user_id, first_seen, last_seen, rfm.recency, rfm.frequency, rfm.monetary,
       CASE WHEN history.frequency IS NULL THEN 'new' WHEN history.frequency = rfm.frequency THEN 'unchanged'
            ELSE 'updated' END AS status
FROM seen JOIN rfm USING (user_id) LEFT JOIN ({RFM_METRICS}) history USING (user_id)"""

REPAIRED_SESSIONS = f"""
WITH {SHOP_AND_DELIVERIES_CTE}, {SESSIONIZED_CTE}
SELECT s.session_id, s.user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(DISTINCT history.session_id) AS earlier_sessions
FROM sessioned s LEFT JOIN ({SESSION_SUMMARY}) history ON s.user_id = history.user_id
  AND event_time = history.session_start
GROUP BY s.session_id, s.user_id"""

REFRESHED_RETENTION = f"""
WITH {SHOP_AND_DELIVERIES_CTE}, {FIRST_EVENT_RETENTION_CTE},
compared AS (
  SELECT cohort_period, period_number, coalesce(history.users, 0) AS users_before, coalesce(active.users, 0) AS users
  FROM active FULL JOIN ({RETENTION_CELLS}) history USING (cohort_period, period_number))
SELECT compared.*, coalesce(sizes.cohort_size, 0) AS cohort_size,
       {rounded_percent_sql("users", "sizes.cohort_size")} AS retention_rate
FROM compared LEFT JOIN sizes USING (cohort_period)"""
