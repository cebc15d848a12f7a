"""DuckDB SQL for the expected output of the volume jobs."""

from footfall.plans.inputs_sql import SHOP_CTE


def volume_series_sql(grain: str, series_key: str) -> str:
    """Build SQL for gap-filled event counts per ``series_key``, labelling each bucket with its start time."""
    return f"""(
  WITH busy AS (
    SELECT {series_key} AS name, date_trunc('{grain}', event_time)::TIMESTAMP AS bucket, count(*) AS events
    FROM log WHERE {series_key} IS NOT NULL GROUP BY 1, 2),
  calendar AS (
    SELECT name, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 {grain})) AS bucket
    FROM busy GROUP BY name)
  SELECT name, bucket, coalesce(events, 0) AS events FROM calendar LEFT JOIN busy USING (name, bucket))"""


# Requires a `series` CTE. The tolerance prevents rounding errors from flagging a count exactly at the threshold.
TRAILING_BANDS_CTE = """
bands AS (
  SELECT *, avg(events) OVER w AS rolling_mean, stddev_samp(events) OVER w AS rolling_std, count(*) OVER w AS size
  FROM series WINDOW w AS (PARTITION BY name ORDER BY bucket ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
judged AS (
  SELECT * EXCLUDE (size), (events - rolling_mean) / nullif(rolling_std, 0) AS deviation,
         size = 7 AND abs(events - rolling_mean) > 3 * rolling_std + 1e-9 AS is_anomaly
  FROM bands)"""

EVENT_COUNTS = f"""
WITH {SHOP_CTE}
SELECT name AS grain, bucket, events FROM {volume_series_sql("hour", "'hour'")}
UNION ALL SELECT name, bucket, events FROM {volume_series_sql("day", "'day'")}
UNION ALL SELECT name, bucket + INTERVAL 6 DAY, events FROM {volume_series_sql("week", "'week'")}
UNION ALL SELECT name, last_day(bucket)::TIMESTAMP, events FROM {volume_series_sql("month", "'month'")}"""

DAILY_VOLUME = f"""
WITH {SHOP_CTE},
bands AS (
  SELECT bucket::DATE AS day, events, if(count(*) OVER w = 7, avg(events) OVER w, NULL) AS rolling_mean,
         if(count(*) OVER w = 7, stddev_samp(events) OVER w, NULL) AS rolling_std
  FROM {volume_series_sql("day", "'all'")} WINDOW w AS (ORDER BY bucket ROWS 6 PRECEDING))
SELECT *, rolling_mean - 3 * rolling_std AS lower_bound, rolling_mean + 3 * rolling_std AS upper_bound,
       coalesce(events NOT BETWEEN lower_bound AND upper_bound, false) AS is_anomaly
FROM bands"""

TRAILING_VOLUME_ANOMALIES = f"""
WITH {SHOP_CTE}, series AS (FROM {volume_series_sql("day", "'day'")} UNION ALL FROM {volume_series_sql("hour", "'hour'")}), {TRAILING_BANDS_CTE}
SELECT name AS grain, bucket, events, rolling_mean, rolling_std, deviation FROM judged WHERE is_anomaly"""

BRAND_VOLUME_ANOMALIES = f"""
WITH {SHOP_CTE}, series AS {volume_series_sql("day", "brand")}, {TRAILING_BANDS_CTE}
SELECT name AS brand, bucket::DATE AS day, events, rolling_mean, rolling_std, deviation FROM judged WHERE is_anomaly"""
