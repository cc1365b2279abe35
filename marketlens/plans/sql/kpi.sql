-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT count(*) AS total_orders, count(DISTINCT c.customer_unique_id) AS total_customers,
  CAST(sum(f.gross_revenue) AS DECIMAL(22,2)) AS total_gross_revenue, CAST(CASE WHEN (count(f.gross_revenue)) <> 0 THEN sign(CAST(round((sum(f.gross_revenue)) * 100) AS HUGEINT)) * sign(CAST(round((count(f.gross_revenue)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(f.gross_revenue)) * 100) AS HUGEINT)) + abs(CAST(round((count(f.gross_revenue)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(f.gross_revenue)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_order_value,
  CAST(CASE WHEN (count(f.days_purchase_to_delivery)) <> 0 THEN sign(CAST(round((sum(f.days_purchase_to_delivery)) * 100) AS HUGEINT)) * sign(CAST(round((count(f.days_purchase_to_delivery)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(f.days_purchase_to_delivery)) * 100) AS HUGEINT)) + abs(CAST(round((count(f.days_purchase_to_delivery)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(f.days_purchase_to_delivery)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_delivery_days,
  CAST(CASE WHEN (count(f.is_late)) <> 0 THEN sign(CAST(round((100 * (sum(f.is_late))) * 100) AS HUGEINT)) * sign(CAST(round((count(f.is_late)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (sum(f.is_late))) * 100) AS HUGEINT)) + abs(CAST(round((count(f.is_late)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(f.is_late)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS late_delivery_rate_pct
FROM order_facts f JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE f.purchase_ts IS NOT NULL AND f.delivered_ts IS NOT NULL
