-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT coalesce(r.order_id, p.order_id) AS order_id, CAST(r.gross_revenue AS DECIMAL(22,2)) AS gross_revenue,
  CAST(p.paid_value AS DECIMAL(22,2)) AS paid_value, CAST(p.paid_value - r.gross_revenue AS DECIMAL(23,2)) AS difference
FROM v_order_revenue r FULL OUTER JOIN v_order_payments p ON r.order_id = p.order_id
WHERE p.paid_value IS NULL OR r.gross_revenue IS NULL OR p.paid_value <> r.gross_revenue
