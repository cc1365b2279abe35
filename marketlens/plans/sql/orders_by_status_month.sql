-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, g AS (
  SELECT strftime(purchase_ts, '%Y-%m-01') AS month, order_status, count(*) AS orders FROM fact_orders GROUP BY 1, 2)
SELECT month, order_status, orders, CAST(CASE WHEN (sum(orders) OVER (PARTITION BY month)) <> 0 THEN sign(CAST(round((100 * (orders)) * 100) AS HUGEINT)) * sign(CAST(round((sum(orders) OVER (PARTITION BY month)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (orders)) * 100) AS HUGEINT)) + abs(CAST(round((sum(orders) OVER (PARTITION BY month)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((sum(orders) OVER (PARTITION BY month)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS share_pct FROM g
