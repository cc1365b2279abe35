-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, pairs AS (
  SELECT i.seller_id, o.order_id, any_value(o.carrier_ts) AS carrier_ts, min(i.shipping_limit_ts) AS limit_ts
  FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
  JOIN v_delivery_metrics m ON m.order_id = o.order_id WHERE m.is_late = 1 GROUP BY i.seller_id, o.order_id)
SELECT p.seller_id, s.state AS seller_state, count(*) AS late_orders, count(*) FILTER (carrier_ts > limit_ts) AS late_handover,
  count(*) FILTER (carrier_ts <= limit_ts) AS late_transit,
  count(*) FILTER (carrier_ts IS NULL OR limit_ts IS NULL) AS unknown_cause
FROM pairs p JOIN dim_sellers s ON s.seller_id = p.seller_id GROUP BY p.seller_id, s.state
