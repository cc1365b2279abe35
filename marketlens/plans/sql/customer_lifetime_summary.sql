-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT co.customer_unique_id, min(co.purchase_ts) AS first_purchase_ts, max(co.purchase_ts) AS last_purchase_ts,
  count(*) AS orders, count(r.gross_revenue) AS orders_with_items,
  CAST(coalesce(sum(r.gross_revenue), 0) AS DECIMAL(22,2)) AS gross_revenue,
  date_sub('day', min(co.purchase_ts), max(co.purchase_ts)) AS active_days
FROM v_customer_orders co LEFT JOIN v_order_revenue r ON co.order_id = r.order_id GROUP BY co.customer_unique_id
