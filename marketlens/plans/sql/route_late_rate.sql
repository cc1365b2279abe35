-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, routes AS (
  SELECT DISTINCT i.order_id, s.state AS seller_state FROM fact_order_items i JOIN dim_sellers s ON i.seller_id = s.seller_id),
joined AS (
  SELECT r.seller_state, c.state AS customer_state, m.days_purchase_to_delivery AS days, m.is_late
  FROM routes r JOIN fact_orders o ON r.order_id = o.order_id JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN v_delivery_metrics m ON m.order_id = r.order_id)
SELECT seller_state, customer_state, count(*) AS orders, count(CASE WHEN is_late = 1 THEN 1 END) AS late_orders,
  CAST(CASE WHEN (count(is_late)) <> 0 THEN sign(CAST(round((100 * (sum(is_late))) * 100) AS HUGEINT)) * sign(CAST(round((count(is_late)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (sum(is_late))) * 100) AS HUGEINT)) + abs(CAST(round((count(is_late)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(is_late)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS late_rate_pct, CAST(CASE WHEN (count(days)) <> 0 THEN sign(CAST(round((sum(days)) * 100) AS HUGEINT)) * sign(CAST(round((count(days)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(days)) * 100) AS HUGEINT)) + abs(CAST(round((count(days)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(days)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_delivery_days
FROM joined GROUP BY seller_state, customer_state
