"""DuckDB reference queries for the session jobs."""

from footfall.plans.inputs_sql import (
    CLEAN_APP_EVENTS,
    CLEAN_CHECKOUT_EVENTS,
    CLEAN_SHOP_EVENTS,
    SESSIONIZED_CTE,
    SHOP_CTE,
)

SESSIONIZED_EVENTS = f"""
WITH {SHOP_CTE}, {SESSIONIZED_CTE} SELECT user_id, event_time, event_type, product_id, session_id FROM sessioned"""

SESSION_SUMMARY = f"""
WITH {SHOP_CTE}, {SESSIONIZED_CTE}
SELECT session_id, user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       round(sum(if(event_type = 'purchase', price, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS purchase_value
FROM sessioned GROUP BY ALL"""

SESSION_GAP_SWEEP = f"""
WITH {SHOP_CTE},
gaps(threshold, time_unit, seconds) AS (
  VALUES (90, 'seconds', 90), (15, 'minutes', 900), (30, 'minutes', 1800), (2, 'hours', 7200)),
tried AS (SELECT user_id, epoch_us(event_time) AS micros, unnest((SELECT list(seconds) FROM gaps)) AS seconds FROM log),
openings AS (
  SELECT *, coalesce(micros - lag(micros) OVER (PARTITION BY seconds, user_id ORDER BY micros) > seconds * 1e6, true)
           AS opens
  FROM tried),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY seconds, user_id ORDER BY micros) AS n FROM openings),
visits AS (SELECT seconds, count(*) AS size FROM numbered GROUP BY seconds, user_id, n)
SELECT threshold, time_unit, count(size) AS sessions, count(*) FILTER (size = 1) AS single_event_sessions,
       avg(size) AS avg_session_length
FROM gaps LEFT JOIN visits USING (seconds) GROUP BY ALL"""

CROSS_SOURCE_SESSIONS = f"""
WITH log AS (
  SELECT user_id, event_time, 'shop' AS source FROM ({CLEAN_SHOP_EVENTS})
  UNION ALL SELECT user_id, event_time, 'checkout' FROM ({CLEAN_CHECKOUT_EVENTS})
  UNION ALL SELECT user_id, event_time, 'app' FROM ({CLEAN_APP_EVENTS})), {SESSIONIZED_CTE}
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) FILTER (source = 'shop') AS shop_count, count(*) FILTER (source = 'checkout') AS checkout_count,
       count(*) FILTER (source = 'app') AS app_count
FROM sessioned GROUP BY user_id, session_id"""
