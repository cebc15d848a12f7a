"""DuckDB reference queries for the clustering jobs that do not involve a randomized fit."""

from footfall.plans.inputs_sql import RFM_CTE, SHOP_CTE, round_half_even_sql

ASSIGNED_CTE = f"""{SHOP_CTE}, {RFM_CTE},
measured AS (
  SELECT *, [sqrt(((recency - c[1]) / 120) ** 2 + ((frequency - c[2]) / 30) ** 2 + ((monetary - c[3]) / 300) ** 2)
             FOR c IN [[31, 6, 44], [172, 5, 37], [333, 4, 29], [93, 52, 455], [41, 210, 1830]]] AS distances
  FROM rfm),
assigned AS (
  SELECT * EXCLUDE (distances), list_position(distances, list_min(distances)) - 1 AS cluster,
         list_min(distances) AS distance
  FROM measured)"""


def _z(column: str) -> str:
    z_score = f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
    return (
        f"if(min({column}) OVER () = max({column}) OVER (), 0, {z_score}) AS {column}_z"
    )


STANDARDIZED_RFM = f"WITH {SHOP_CTE}, {RFM_CTE} SELECT user_id, {_z('recency')}, {_z('frequency')}, {_z('monetary')} FROM rfm"

ASSIGNED_CLUSTERS = f"WITH {ASSIGNED_CTE} SELECT * FROM assigned"

CLUSTER_PROFILE = f"""
WITH {ASSIGNED_CTE}
SELECT cluster, {round_half_even_sql("avg(recency)")} AS avg_recency, {round_half_even_sql("avg(frequency)")} AS avg_frequency,
       {round_half_even_sql("avg(monetary)")} AS avg_monetary, count(*) AS user_count
FROM assigned GROUP BY cluster"""
