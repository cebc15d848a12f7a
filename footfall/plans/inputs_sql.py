"""Shared CTEs and expressions for the DuckDB reference queries, written for clarity rather than scale."""

VALID_EVENT_PREDICATE = "user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price >= 0"

CLEAN_SHOP_EVENTS = f"SELECT DISTINCT * FROM shop_events WHERE {VALID_EVENT_PREDICATE}"
CLEAN_DELIVERED_EVENTS = f"SELECT DISTINCT * EXCLUDE (delivered_on) FROM event_deliveries WHERE {VALID_EVENT_PREDICATE}"
CLEAN_CHECKOUT_EVENTS = f"""
SELECT DISTINCT * REPLACE (if(isnan(revenue), NULL, revenue) AS revenue)
FROM checkout_events WHERE {VALID_EVENT_PREDICATE} AND quantity > 0"""
CLEAN_APP_EVENTS = """
SELECT uid AS user_id, event_name AS event_type,
       make_timestamp((ts_nanos - (ts_nanos % 1000 + 1000) % 1000) // 1000) AS event_time
FROM (SELECT DISTINCT * FROM app_events)
WHERE uid IS NOT NULL AND event_name IS NOT NULL AND ts_nanos IS NOT NULL"""

# Each of these defines the `log` CTE that the SQL fragments below depend on.
SHOP_CTE = f"log AS ({CLEAN_SHOP_EVENTS})"
CHECKOUT_CTE = f"log AS ({CLEAN_CHECKOUT_EVENTS})"
SHOP_AND_DELIVERIES_CTE = f"log AS ({CLEAN_SHOP_EVENTS} UNION {CLEAN_DELIVERED_EVENTS})"

CALENDAR_COLUMNS = """
  event_time::DATE AS date, hour(event_time)::INT AS hour, isodow(event_time)::INT - 1 AS day_of_week,
  week(event_time)::INT AS week, month(event_time)::INT AS month"""

SESSIONIZED_CTE = """
openings AS (
  SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000, true) AS opens
  FROM log WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
sessioned AS (
  SELECT * EXCLUDE (opens), user_id || '_' || sum(opens::INT) OVER w AS session_id
  FROM openings WINDOW w AS (PARTITION BY user_id ORDER BY event_time))"""

RFM_CTE = """
rfm AS (
  SELECT user_id, (epoch_us((SELECT max(event_time) FROM log)) - epoch_us(max(event_time))) // 86400000000 AS recency,
         count(*) AS frequency, round(sum(price::DECIMAL(38, 6)), 2)::DOUBLE AS monetary
  FROM log GROUP BY user_id)"""


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half-even to 2 decimals, or null if ``denominator`` is 0."""
    return (
        f"round_even(10000::DOUBLE * ({numerator}) / nullif({denominator}, 0), 0) / 100"
    )


def round_half_even_sql(value: str, digits: int = 2) -> str:
    """Build SQL for half-even rounding that treats values within floating-point error of a tie as ties."""
    return f"round_even(round(({value}) * 1e{digits}, 7), 0) / 1e{digits}"
