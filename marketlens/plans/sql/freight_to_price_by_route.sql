-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, pos AS (
  SELECT order_id, seller_id, count(*) AS items, sum(price) AS price, sum(freight_value) AS freight
  FROM fact_order_items GROUP BY 1, 2),
routed AS (
  SELECT s.state AS seller_state, c.state AS customer_state, p.order_id, p.items, p.price, p.freight
  FROM pos p JOIN dim_sellers s ON p.seller_id = s.seller_id JOIN fact_orders o ON p.order_id = o.order_id
  JOIN dim_customers c ON o.customer_id = c.customer_id)
SELECT seller_state, customer_state, CAST(sum(items) AS BIGINT) AS items, count(DISTINCT order_id) AS orders,
  CAST(sum(price) AS DECIMAL(22,2)) AS price, CAST(sum(freight) AS DECIMAL(22,2)) AS freight,
  CAST(CASE WHEN (sum(price + freight)) <> 0 THEN sign(CAST(round((100 * (sum(freight))) * 100) AS HUGEINT)) * sign(CAST(round((sum(price + freight)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (sum(freight))) * 100) AS HUGEINT)) + abs(CAST(round((sum(price + freight)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((sum(price + freight)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS freight_share_pct,
  CAST(CASE WHEN (sum(items)) <> 0 THEN sign(CAST(round((sum(freight)) * 100) AS HUGEINT)) * sign(CAST(round((sum(items)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(freight)) * 100) AS HUGEINT)) + abs(CAST(round((sum(items)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((sum(items)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_freight_per_item
FROM routed GROUP BY seller_state, customer_state
