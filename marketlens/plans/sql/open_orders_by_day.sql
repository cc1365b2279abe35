-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, last AS (SELECT greatest(max(purchase_ts), max(delivered_ts))::DATE AS day FROM fact_orders),
followed AS (
  SELECT o.*, c.state FROM fact_orders o JOIN dim_customers c ON c.customer_id = o.customer_id
  WHERE o.purchase_ts IS NOT NULL AND NOT (o.delivered_ts IS NULL AND lower(o.order_status) IN ('delivered', 'canceled', 'unavailable'))),
days AS (
  SELECT unnest(generate_series((SELECT min(purchase_ts)::DATE FROM followed), (SELECT day FROM last), INTERVAL 1 DAY))::DATE AS day)
SELECT d.day, f.state, count(*) AS open_orders, count(*) FILTER (f.estimated_delivery_date <= d.day) AS overdue_orders
FROM days d JOIN followed f ON f.purchase_ts::DATE <= d.day AND (f.delivered_ts IS NULL OR f.delivered_ts::DATE > d.day)
GROUP BY d.day, f.state
