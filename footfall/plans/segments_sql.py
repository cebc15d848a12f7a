"""DuckDB reference queries for the RFM jobs."""

from footfall.plans.inputs_sql import (
    CHECKOUT_CTE,
    CLEAN_APP_EVENTS,
    CLEAN_SHOP_EVENTS,
    RFM_CTE,
    SHOP_CTE,
    VALID_EVENT_PREDICATE,
)

# Requires the CTE `rfm`. Quantile edges are rounded so interpolation error can't put a boundary value in the wrong bin.
_SCORED_CTE = """
metrics AS (
  SELECT user_id, unnest(['recency', 'frequency', 'monetary']) AS metric,
         unnest([recency, frequency, monetary]::DOUBLE[]) AS value
  FROM rfm),
scales AS (
  SELECT metric, count(DISTINCT value) AS levels,
         [round(edge, 6) FOR edge IN quantile_cont(value, [0, 0.2, 0.4, 0.6, 0.8, 1])] AS edges
  FROM metrics GROUP BY metric),
graded AS (
  SELECT user_id, metric, len(list_distinct(edges)) < 6 AS tied, len([e FOR e IN edges[2:5] IF e < value]) AS passed,
         CASE WHEN levels = 1 THEN 3
              WHEN tied THEN 1 + round_even(4 * (dense_rank() OVER (PARTITION BY metric ORDER BY value) - 1)
                / (levels - 1), 0)
              WHEN metric = 'recency' THEN 5 - passed ELSE 1 + passed END::INT AS score
  FROM metrics JOIN scales USING (metric)),
scores AS (
  SELECT user_id, max(score) FILTER (metric = 'recency') AS r_score,
         max(score) FILTER (metric = 'frequency') AS f_score,
         max(score) FILTER (metric = 'monetary') AS m_score
  FROM graded GROUP BY user_id),
scored AS (SELECT *, concat(r_score, f_score, m_score) AS rfm_score FROM rfm JOIN scores USING (user_id))"""

_SEGMENTED_CTE = f"""{RFM_CTE}, {_SCORED_CTE},
segmented AS (
  SELECT *, CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
                 WHEN f_score >= 4 THEN 'Loyal Customers'
                 WHEN least(r_score, f_score) >= 3 THEN 'Potential Loyalists'
                 WHEN r_score >= 4 THEN 'New Customers'
                 WHEN f_score = 3 THEN 'At Risk'
                 WHEN r_score = 3 THEN 'About to Sleep'
                 WHEN m_score >= 4 THEN 'Can''t Lose Them'
                 ELSE 'Hibernating' END AS segment
  FROM scored)"""

RFM_METRICS = f"WITH {SHOP_CTE}, {RFM_CTE} SELECT * FROM rfm"

RFM_REVENUE_AT_DATE = f"""
WITH {CHECKOUT_CTE}
SELECT user_id, floor((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(max(event_time))) / 86400e6)::BIGINT AS recency,
       count(*) AS frequency, round(sum(if(isfinite(revenue), revenue, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS monetary
FROM log GROUP BY user_id"""

RFM_QUANTILE_SCORES = f"""
WITH renamed AS (
  SELECT o_custkey AS user_id, o_orderstatus AS event_type, o_orderdate AS event_time, o_totalprice AS price
  FROM orders),
log AS (SELECT * FROM renamed WHERE {VALID_EVENT_PREDICATE}), {RFM_CTE}, {_SCORED_CTE}
SELECT * FROM scored"""

RFM_PURCHASE_COUNT_SCORES = f"""
WITH log AS ({CLEAN_APP_EVENTS}),
rfm AS (
  SELECT user_id, (epoch_us((SELECT max(event_time) FROM log)) - epoch_us(max(event_time))) // 86400000000 AS recency,
         count(*) AS frequency, count(*) FILTER (event_type = 'purchase') AS monetary
  FROM log GROUP BY user_id HAVING monetary > 0), {_SCORED_CTE}
SELECT * EXCLUDE (rfm_score),
       if((SELECT bool_or(tied) FROM graded WHERE metric = 'recency'), 6 - r_score, r_score) AS r_score_consistent
FROM scored"""

RFM_SEGMENTS = f"WITH {SHOP_CTE}, {_SEGMENTED_CTE} SELECT * FROM segmented"

SEGMENT_DISTRIBUTION = (
    f"SELECT segment, count(*) AS users FROM ({RFM_SEGMENTS}) GROUP BY segment"
)

SEGMENT_PROFILE = f"""
SELECT segment, count(*) AS users, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary
FROM ({RFM_SEGMENTS}) GROUP BY segment"""

FUNNEL_BY_RFM_SEGMENT = f"""
WITH {SHOP_CTE}, {_SEGMENTED_CTE}, doers AS (SELECT user_id, list(DISTINCT event_type) AS types FROM log GROUP BY user_id)
SELECT segment, count(*) AS users, count(*) FILTER (list_has_all(types, ['view'])) AS view_users,
       count(*) FILTER (list_has_all(types, ['view', 'cart'])) AS cart_users,
       count(*) FILTER (list_has_all(types, ['view', 'cart', 'purchase'])) AS purchase_users
FROM segmented JOIN doers USING (user_id) GROUP BY segment"""

SEGMENT_MIGRATION = f"""
SELECT coalesce(early.segment, 'none') AS segment_before, late.segment AS segment_after, count(*) AS users
FROM ({RFM_SEGMENTS}) late
LEFT JOIN (WITH log AS ({CLEAN_SHOP_EVENTS} AND event_time < '2024-07-01'), {_SEGMENTED_CTE} SELECT * FROM segmented) early
  USING (user_id)
GROUP BY ALL"""

RFM_MONTHLY_SNAPSHOTS = f"""
WITH {SHOP_CTE},
dates AS (
  SELECT (unnest(generate_series(date_trunc('month', min(event_time)), max(event_time), INTERVAL 1 MONTH))
          + INTERVAL 1 MONTH)::DATE AS snapshot_date
  FROM log)
SELECT snapshot_date, user_id,
       (epoch_us(snapshot_date::TIMESTAMP) - epoch_us(max(event_time))) // 86400000000 AS recency,
       count(*) AS frequency, round(sum(price::DECIMAL(38, 6)), 2)::DOUBLE AS monetary
FROM dates JOIN log ON event_time < snapshot_date GROUP BY snapshot_date, user_id"""
