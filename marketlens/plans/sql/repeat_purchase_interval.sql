-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT c.order_id, c.customer_unique_id, c.order_number, p.order_id AS previous_order_id,
  date_sub('day', p.purchase_ts, c.purchase_ts) AS days_since_previous
FROM v_customer_orders c JOIN v_customer_orders p
  ON c.customer_unique_id = p.customer_unique_id AND p.order_number = c.order_number - 1
WHERE c.order_number >= 2
