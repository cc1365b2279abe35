-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, delivered AS (
  SELECT DISTINCT s.state AS seller_state, strftime(o.purchase_ts, '%Y-%m-01') AS month, o.order_id,
    date_diff('day', CAST(o.delivered_ts AS DATE), o.estimated_delivery_date) AS days_early
  FROM fact_orders o JOIN fact_order_items i ON i.order_id = o.order_id JOIN dim_sellers s ON s.seller_id = i.seller_id
  WHERE o.purchase_ts IS NOT NULL AND o.delivered_ts IS NOT NULL AND o.estimated_delivery_date IS NOT NULL),
groups AS (SELECT seller_state, month, days_early, count(*) AS orders FROM delivered GROUP BY ALL),
shares AS (
  SELECT g.seller_state, g.month, g.days_early, any_value(g.orders) AS orders, count(*) AS everything,
    count(*) FILTER (d.days_early >= g.days_early) AS as_early
  FROM groups g JOIN delivered d ON d.seller_state IS NOT DISTINCT FROM g.seller_state AND d.month = g.month GROUP BY ALL)
SELECT seller_state, month, CAST(days_early AS INTEGER) AS days_early, orders,
  CAST(((20000 * as_early + everything) // (2 * everything)) * 0.01 AS DECIMAL(22,2)) AS on_time_pct FROM shares
