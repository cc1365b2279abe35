-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, last AS (SELECT greatest(max(purchase_ts), max(delivered_ts)) AS ts FROM fact_orders),
followed AS (
  SELECT c.state, o.delivered_ts IS NOT NULL AS delivered,
    greatest(0, (epoch(coalesce(o.delivered_ts, (SELECT ts FROM last))) - epoch(o.purchase_ts))::BIGINT // 86400) AS days
  FROM fact_orders o JOIN dim_customers c ON c.customer_id = o.customer_id
  WHERE o.purchase_ts IS NOT NULL AND NOT (o.delivered_ts IS NULL AND lower(o.order_status) IN ('delivered', 'canceled', 'unavailable'))),
steps AS (
  SELECT s.state, s.days, count(*) AS at_risk, count(*) FILTER (f.delivered AND f.days = s.days) AS delivered_orders
  FROM (SELECT DISTINCT state, days FROM followed WHERE delivered) s
  JOIN followed f ON f.state IS NOT DISTINCT FROM s.state AND f.days >= s.days GROUP BY s.state, s.days)
SELECT a.state, a.days, a.at_risk, a.delivered_orders, product(1 - b.delivered_orders / b.at_risk) AS undelivered_share
FROM steps a JOIN steps b ON b.state IS NOT DISTINCT FROM a.state AND b.days <= a.days
GROUP BY a.state, a.days, a.at_risk, a.delivered_orders
