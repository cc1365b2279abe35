-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, sold AS (
  SELECT DISTINCT i.order_id, i.seller_id, s.state AS seller_state, c.state AS customer_state, o.purchase_ts, o.delivered_ts, m.is_late
  FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id JOIN v_delivery_metrics m ON m.order_id = o.order_id
  JOIN dim_sellers s ON s.seller_id = i.seller_id JOIN dim_customers c ON c.customer_id = o.customer_id),
by_seller AS (
  SELECT a.order_id, a.seller_id, count(DISTINCT p.order_id) AS n, count(DISTINCT p.order_id) FILTER (p.is_late = 1) AS late
  FROM sold a LEFT JOIN sold p ON p.seller_id = a.seller_id AND p.order_id <> a.order_id
    AND p.delivered_ts < a.purchase_ts AND p.is_late IS NOT NULL
  WHERE a.purchase_ts IS NOT NULL GROUP BY a.order_id, a.seller_id),
by_route AS (
  SELECT a.order_id, a.seller_id, count(DISTINCT p.order_id) AS n, count(DISTINCT p.order_id) FILTER (p.is_late = 1) AS late
  FROM sold a LEFT JOIN sold p ON p.seller_state IS NOT DISTINCT FROM a.seller_state
    AND p.customer_state IS NOT DISTINCT FROM a.customer_state AND p.order_id <> a.order_id
    AND p.delivered_ts < a.purchase_ts AND p.is_late IS NOT NULL
  WHERE a.purchase_ts IS NOT NULL GROUP BY a.order_id, a.seller_id)
SELECT s.order_id, s.seller_id, s.n AS seller_deliveries, s.late AS seller_late, r.n AS route_deliveries, r.late AS route_late
FROM by_seller s JOIN by_route r ON r.order_id = s.order_id AND r.seller_id = s.seller_id
