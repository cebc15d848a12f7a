"""DuckDB reference queries for the cohort jobs."""

from footfall.plans.inputs_sql import (
    CHECKOUT_CTE,
    SESSIONIZED_CTE,
    SHOP_CTE,
    rounded_percent_sql,
)

_FIRST_EVENTS_CTE = (
    "starts AS (SELECT user_id, min(event_time) AS start FROM log GROUP BY user_id)"
)

# Requires the `log` and `starts(user_id, start)` CTEs.
_RETENTION_CELLS_CTE = f"""
placed AS (
  SELECT *, strftime(start, '%Y-%m') AS cohort_period,
         ((year(event_time) - year(start)) * 12 + month(event_time) - month(start))::INT AS period_number
  FROM log JOIN starts USING (user_id)),
active AS (SELECT cohort_period, period_number, count(DISTINCT user_id) AS users FROM placed GROUP BY ALL),
sizes AS (SELECT cohort_period, users AS cohort_size FROM active WHERE period_number = 0),
cells AS (
  SELECT *, {rounded_percent_sql("users", "cohort_size")} AS retention_rate
  FROM active LEFT JOIN sizes USING (cohort_period))"""

FIRST_EVENT_RETENTION_CTE = f"{_FIRST_EVENTS_CTE}, {_RETENTION_CELLS_CTE}"


def _retention_rate_sql(period: int) -> str:
    return f"coalesce(max(retention_rate) FILTER (period_number = {period}), 0)"


USER_COHORTS = f"""
WITH {SHOP_CTE}, {_FIRST_EVENTS_CTE}
SELECT user_id, start AS cohort_date, strftime(start, '%Y-%m') AS cohort_period FROM starts"""

RETENTION_CELLS = f"WITH {SHOP_CTE}, {FIRST_EVENT_RETENTION_CTE} SELECT * FROM cells"

RETENTION_BY_REGISTRATION = f"""
WITH {SHOP_CTE}, starts AS (SELECT user_id, registered_at AS start FROM registrations WHERE registered_at IS NOT NULL),
{_RETENTION_CELLS_CTE} SELECT * FROM cells"""

RETENTION_MATRIX = f"""
WITH {SHOP_CTE}, {FIRST_EVENT_RETENTION_CTE}
SELECT cohort_period, {", ".join(f"{_retention_rate_sql(n)} AS month_{n}" for n in range(12))} FROM cells GROUP BY cohort_period"""

COHORT_BEST_WORST = f"""
WITH {SHOP_CTE}, {FIRST_EVENT_RETENTION_CTE},
rates AS (SELECT cohort_period, {_retention_rate_sql(1)} AS retention_month_1 FROM cells GROUP BY cohort_period)
(SELECT 'best' AS kind, * FROM rates ORDER BY retention_month_1 DESC, cohort_period LIMIT 1)
UNION ALL (SELECT 'worst', * FROM rates ORDER BY retention_month_1, cohort_period LIMIT 1)"""

AVERAGE_RETENTION = f"""
WITH {SHOP_CTE}, {FIRST_EVENT_RETENTION_CTE},
periods AS (SELECT unnest(range(least(6, count(DISTINCT period_number))))::INT AS period_number FROM cells)
SELECT period_number, coalesce(sum(retention_rate), 0) / (SELECT count(*) FROM sizes) AS avg_retention
FROM periods LEFT JOIN cells USING (period_number) GROUP BY period_number"""

RETENTION_CURVES = f"""
WITH {SHOP_CTE}, {FIRST_EVENT_RETENTION_CTE},
points AS (
  SELECT cohort_period, unnest((SELECT list(DISTINCT period_number) FROM cells)) AS period_number
  FROM (SELECT cohort_period FROM sizes ORDER BY cohort_period LIMIT 8))
SELECT cohort_period, period_number, coalesce(retention_rate, 0) AS retention_rate
FROM points LEFT JOIN cells USING (cohort_period, period_number)"""

COHORT_BEHAVIOR = f"""
WITH {CHECKOUT_CTE}, {SESSIONIZED_CTE}, {_FIRST_EVENTS_CTE}
SELECT strftime(start, '%Y-%m') AS cohort, count(DISTINCT user_id) AS total_users, count(*) AS total_events,
       total_events / total_users AS avg_events_per_user,
       total_events / count(DISTINCT session_id) AS avg_session_length,
       round(sum(if(isfinite(revenue), revenue, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS total_revenue,
       total_revenue / total_users AS avg_revenue_per_user
FROM sessioned JOIN starts USING (user_id) GROUP BY cohort"""

# One row per cohort and period, up to the last month in the event log.
ALL_PERIODS_CTE = """
all_periods AS (
  SELECT cohort_period, cohort_size,
         unnest(range(date_diff('month', (cohort_period || '-01')::DATE, (SELECT max(event_time) FROM log)) + 1))::INT
           AS period_number
  FROM sizes)"""

COHORT_REVENUE_CURVE = f"""
WITH {CHECKOUT_CTE}, {FIRST_EVENT_RETENTION_CTE}, {ALL_PERIODS_CTE},
earned AS (
  SELECT cohort_period, period_number, cohort_size,
         round(sum(if(isfinite(revenue), revenue, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS revenue
  FROM all_periods LEFT JOIN placed USING (cohort_period, period_number) GROUP BY 1, 2, 3)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_period ORDER BY period_number) / cohort_size
         AS cumulative_revenue_per_user
FROM earned"""
