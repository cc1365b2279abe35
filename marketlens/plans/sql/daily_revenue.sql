-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT purchase_date, count(*) AS orders, CAST(sum(items_count) AS BIGINT) AS items,
  CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS gross_revenue
FROM v_order_revenue WHERE purchase_date IS NOT NULL GROUP BY purchase_date
