"""DuckDB reference queries for the funnel jobs."""

from footfall.plans.inputs_sql import SESSIONIZED_CTE, SHOP_CTE, rounded_percent_sql

_PURCHASE_STEPS = "['view', 'cart', 'purchase']"
_SEVERITY_EXPR = "CASE WHEN drop_off_rate >= 40 THEN 'High' WHEN drop_off_rate >= 20 THEN 'Medium' END AS severity"

# Requires the CTEs `specs(name, steps)` and `doers(name, types)`; the latter has one row per funnel and user.
_FUNNELS_CTE = f"""
positions AS (SELECT name, steps, unnest(range(1, len(steps) + 1))::INT AS step_number FROM specs),
counts AS (
  SELECT p.name, steps[step_number] AS step, step_number,
         count(*) FILTER (list_has_all(types, steps[:step_number]) AND list_count(steps[:step_number]) = step_number)
           AS users
  FROM positions p LEFT JOIN doers d ON p.name = d.name GROUP BY 1, 2, 3),
lagged AS (SELECT *, lag(users) OVER (PARTITION BY name ORDER BY step_number) AS previous FROM counts),
funnels AS (
  SELECT name, step, step_number, users,
         if(step_number = 1, 100, coalesce({rounded_percent_sql("users", "previous")}, 0)) AS conversion_rate,
         if(step_number = 1, 0, coalesce({rounded_percent_sql("previous - users", "previous")}, 100)) AS drop_off_rate
  FROM lagged)"""


def _purchase_funnels_cte(segment_expr: str) -> str:
    return f"""{SHOP_CTE},
doers AS (
  SELECT name, list(DISTINCT event_type) AS types FROM (SELECT *, {segment_expr} AS name FROM log) GROUP BY name, user_id),
specs AS (SELECT DISTINCT name, {_PURCHASE_STEPS} AS steps FROM doers), {_FUNNELS_CTE}"""


_OVERALL_FUNNEL_CTE = f"""{SHOP_CTE},
doers AS (SELECT 'all' AS name, list(DISTINCT event_type) AS types FROM log GROUP BY user_id),
specs AS (SELECT 'all' AS name, {_PURCHASE_STEPS} AS steps), {_FUNNELS_CTE}"""

_SPEC_FUNNELS_CTE = f"""{SHOP_CTE},
specs AS (SELECT funnel_name AS name, step_types AS steps FROM funnel_specs),
doers AS (
  SELECT unnest((SELECT list(name) FROM specs)) AS name, list(DISTINCT event_type) AS types FROM log GROUP BY user_id),
{_FUNNELS_CTE}"""

PURCHASE_FUNNEL = f"WITH {_OVERALL_FUNNEL_CTE} SELECT * EXCLUDE (name) FROM funnels"

FUNNEL_REPORT = (
    f"WITH {_OVERALL_FUNNEL_CTE} SELECT * EXCLUDE (name), {_SEVERITY_EXPR} FROM funnels"
)

FUNNEL_BY_BRAND = f"WITH {_purchase_funnels_cte('brand')} SELECT * RENAME (name AS segment) FROM funnels"

FUNNEL_BY_COHORT = f"""
WITH {_purchase_funnels_cte("strftime(min(event_time) OVER (PARTITION BY user_id), '%Y-%m')")}
SELECT * RENAME (name AS cohort_period) FROM funnels"""

CATEGORY_DROP_OFFS = f"""
WITH {_purchase_funnels_cte("category_id")}
SELECT name AS category_id, step, step_number, drop_off_rate, {_SEVERITY_EXPR}
FROM funnels WHERE name IS NOT NULL AND drop_off_rate >= 20"""

FUNNELS_FROM_SPECS = (
    f"WITH {_SPEC_FUNNELS_CTE} SELECT * RENAME (name AS funnel_name) FROM funnels"
)

FUNNEL_DROP_OFFS = f"""
WITH {_SPEC_FUNNELS_CTE}
SELECT name AS funnel_name, step, step_number, drop_off_rate, {_SEVERITY_EXPR} FROM funnels WHERE drop_off_rate >= 20"""

OVERALL_CONVERSION = f"""
WITH {_SPEC_FUNNELS_CTE}
SELECT name AS funnel_name, count(*)::INT AS n_steps, max(users) AS first_users, min(users) AS last_users,
       if(n_steps < 3, 0, 100 * last_users / nullif(first_users, 0)) AS conversion_rate
FROM funnels GROUP BY name"""

CONVERSION_TIME_PER_USER = f"""
WITH {SHOP_CTE}
SELECT user_id, (epoch_us(max(event_time) FILTER (event_type = 'purchase'))
                 - epoch_us(min(event_time) FILTER (event_type = 'view'))) / 3.6e9 AS time_to_conversion_hours
FROM log GROUP BY user_id HAVING time_to_conversion_hours IS NOT NULL"""

CONVERSION_TIME_STATS = f"""
SELECT avg(h) AS mean_hours, median(h) AS median_hours, min(h) AS min_hours, max(h) AS max_hours,
       stddev_samp(h) AS std_hours
FROM ({CONVERSION_TIME_PER_USER}) AS times(user_id, h) HAVING count(*) > 0"""

SESSION_FUNNEL_BY_MONTH = f"""
WITH {SHOP_CTE}, {SESSIONIZED_CTE},
visits AS (
  SELECT strftime(min(event_time), '%Y-%m') AS month, list(event_type) AS types FROM sessioned GROUP BY session_id)
SELECT month, count(*) AS sessions, count(*) FILTER (list_has_all(types, ['view'])) AS view_sessions,
       count(*) FILTER (list_has_all(types, ['view', 'cart'])) AS cart_sessions,
       count(*) FILTER (list_has_all(types, {_PURCHASE_STEPS})) AS purchase_sessions,
       100 * purchase_sessions / nullif(view_sessions, 0) AS conversion_rate
FROM visits GROUP BY month"""

FUNNEL_IN_TIME_ORDER = f"""
WITH {_OVERALL_FUNNEL_CTE},
viewed AS (SELECT user_id, min(event_time) AS since FROM log WHERE event_type = 'view' GROUP BY user_id),
carted AS (
  SELECT user_id, min(event_time) AS since FROM log JOIN viewed v USING (user_id)
  WHERE event_type = 'cart' AND event_time >= v.since GROUP BY user_id),
bought AS (
  SELECT DISTINCT user_id FROM log JOIN carted USING (user_id) WHERE event_type = 'purchase' AND event_time >= since)
SELECT step, step_number, users AS users_any_order,
       [(SELECT count(*) FROM viewed), (SELECT count(*) FROM carted), (SELECT count(*) FROM bought)][step_number]
         AS users_in_order
FROM funnels"""
