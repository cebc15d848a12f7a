"""DuckDB reference queries for the data preparation jobs."""

from footfall.plans.inputs_sql import (
    CALENDAR_COLUMNS,
    CLEAN_CHECKOUT_EVENTS,
    SESSIONIZED_CTE,
    SHOP_CTE,
)


def nullify_missing_sql(expr: str) -> str:
    """Build SQL that converts missing-value markers in a CSV field to null."""
    return f"CASE WHEN {expr} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {expr} END"


def parse_utc_time_sql(expr: str) -> str:
    """Build SQL that parses a timestamp string and converts it to UTC."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z| UTC|[+-]\d\d:[0-5]\d)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') THEN
      TRY_CAST(regexp_extract({expr}, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP)
      - to_minutes(CASE {expr}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                   * coalesce(TRY_CAST({expr}[-5:-4] AS INT) * 60 + TRY_CAST({expr}[-2:] AS INT), 0)) END"""


RELOADED_EVENTS = f"""
SELECT event_time, {nullify_missing_sql("event_type")} AS event_type, product_id, category_id,
       {nullify_missing_sql("category_code")} AS category_code, {nullify_missing_sql("brand")} AS brand,
       if(isnan(price), NULL, price) AS price, user_id, {nullify_missing_sql("user_session")} AS user_session
FROM shop_events"""

STANDARD_APP_EVENTS = """
SELECT uid AS user_id, event_name AS event_type,
       make_timestamp((ts_nanos - (ts_nanos % 1000 + 1000) % 1000) // 1000) AS timestamp, client_time, platform
FROM app_events"""

PARSED_CLIENT_TIMES = f"SELECT uid, client_time, {parse_utc_time_sql('client_time')} AS timestamp FROM app_events"

INGEST_PROFILE = f"""
WITH {SHOP_CTE}, {SESSIONIZED_CTE}
SELECT count(*) AS raw_rows, count(DISTINCT user_id) AS raw_users, min(event_time) AS first_time,
       max(event_time) AS last_time, count(*) - count(event_time) AS missing_times,
       (SELECT count(*) FROM log) AS clean_rows, (SELECT count(DISTINCT user_id) FROM log) AS clean_users,
       (SELECT count(DISTINCT session_id) FROM sessioned) AS sessions
FROM shop_events"""

DISTINCT_EVENTS = "SELECT DISTINCT * REPLACE (if(isnan(price), NULL, price) AS price) FROM shop_events"

CLEAN_EVENTS = CLEAN_CHECKOUT_EVENTS

CLEANING_AUDIT = f"""
WITH once AS (
  SELECT 'shop_events' AS source_table, * FROM ({DISTINCT_EVENTS})
  UNION ALL BY NAME
  SELECT DISTINCT 'checkout_events' AS source_table,
         * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(revenue), NULL, revenue) AS revenue)
         FROM checkout_events),
keyed AS (SELECT * FROM once WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL),
priced AS (SELECT * FROM keyed WHERE isfinite(price) AND price >= 0),
sources(source_table, size) AS (
  SELECT 'shop_events', count(*) FROM shop_events UNION ALL SELECT 'checkout_events', count(*) FROM checkout_events),
stages AS (
  SELECT source_table, unnest(range(1, if(source_table = 'shop_events', 4, 5))) AS n,
         [size, (SELECT count(*) FROM once WHERE source_table = s.source_table),
          (SELECT count(*) FROM keyed WHERE source_table = s.source_table),
          (SELECT count(*) FROM priced WHERE source_table = s.source_table),
          (SELECT count(*) FROM priced WHERE quantity > 0)] AS sizes
  FROM sources s)
SELECT source_table, n::INT AS rule_number, ['duplicate', 'missing_key', 'bad_price', 'bad_quantity'][n] AS rule_name,
       sizes[n] AS rows_in, sizes[n] - sizes[n + 1] AS rows_removed, sizes[n + 1] AS rows_out
FROM stages"""

CALENDAR_FEATURES = f"WITH {SHOP_CTE} SELECT user_id, event_type, event_time, {CALENDAR_COLUMNS} FROM log"
