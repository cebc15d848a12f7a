"""DuckDB reference queries that compute the exact values used to validate the estimates."""

from footfall.plans.cohorts_sql import ALL_PERIODS_CTE, FIRST_EVENT_RETENTION_CTE
from footfall.plans.inputs_sql import SHOP_CTE

EXACT_ACTIVE_USERS = f"""
WITH {SHOP_CTE}
SELECT 'day' AS grain, event_time::DATE AS period_start, count(DISTINCT user_id) AS users FROM log GROUP BY ALL
UNION ALL SELECT 'month', date_trunc('month', event_time)::DATE, count(DISTINCT user_id) FROM log GROUP BY ALL
UNION ALL SELECT 'all', min(event_time)::DATE, count(DISTINCT user_id) FROM log HAVING count(*) > 0"""

EXACT_RETENTION = f"""
WITH {SHOP_CTE}, {FIRST_EVENT_RETENTION_CTE}, {ALL_PERIODS_CTE}
SELECT cohort_period, period_number, coalesce(active.users, 0) AS users, cohort_size,
       100 * coalesce(active.users, 0) / cohort_size AS retention_rate
FROM all_periods LEFT JOIN active USING (cohort_period, period_number)"""

EXACT_CATEGORY_FUNNELS = f"""
WITH {SHOP_CTE},
doers AS (
  SELECT category_id, list(DISTINCT event_type) AS types, ['view', 'cart', 'purchase'] AS steps, unnest([1, 2, 3]) AS n
  FROM log WHERE category_id IS NOT NULL GROUP BY category_id, user_id)
SELECT category_id, steps[n] AS step, n AS step_number, count(*) FILTER (list_has_all(types, steps[:n])) AS users
FROM doers GROUP BY 1, 2, 3"""
