-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, monthly AS (
  SELECT purchase_month, sum(gross_revenue) AS revenue FROM v_order_revenue
  WHERE purchase_month IS NOT NULL AND purchase_month < '2018-09-01' GROUP BY purchase_month),
lagged AS (SELECT purchase_month, revenue, lag(revenue) OVER (ORDER BY purchase_month) AS prev FROM monthly)
SELECT purchase_month, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(CASE WHEN (prev) <> 0 THEN sign(CAST(round((100 * (revenue - prev)) * 100) AS HUGEINT)) * sign(CAST(round((prev) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (revenue - prev)) * 100) AS HUGEINT)) + abs(CAST(round((prev) * 100) AS HUGEINT))) // (2 * abs(CAST(round((prev) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS mom_growth_pct
FROM lagged ORDER BY purchase_month
