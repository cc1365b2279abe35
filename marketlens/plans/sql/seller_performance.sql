-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, pairs AS (
  SELECT seller_id, order_id, count(*) AS items, sum(price + freight_value) AS gross FROM fact_order_items GROUP BY 1, 2)
SELECT p.seller_id, s.state AS seller_state, count(*) AS orders, CAST(sum(p.items) AS BIGINT) AS items,
  CAST(sum(p.gross) AS DECIMAL(22,2)) AS gross_revenue, count(m.delivered_ts) AS delivered_orders,
  CAST(CASE WHEN (count(m.days_purchase_to_delivery)) <> 0 THEN sign(CAST(round((sum(m.days_purchase_to_delivery)) * 100) AS HUGEINT)) * sign(CAST(round((count(m.days_purchase_to_delivery)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(m.days_purchase_to_delivery)) * 100) AS HUGEINT)) + abs(CAST(round((count(m.days_purchase_to_delivery)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(m.days_purchase_to_delivery)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_delivery_days,
  CAST(CASE WHEN (count(m.is_late)) <> 0 THEN sign(CAST(round((100 * (sum(m.is_late))) * 100) AS HUGEINT)) * sign(CAST(round((count(m.is_late)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (sum(m.is_late))) * 100) AS HUGEINT)) + abs(CAST(round((count(m.is_late)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(m.is_late)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS late_rate_pct
FROM pairs p JOIN v_delivery_metrics m ON p.order_id = m.order_id JOIN dim_sellers s ON p.seller_id = s.seller_id
GROUP BY p.seller_id, s.state
