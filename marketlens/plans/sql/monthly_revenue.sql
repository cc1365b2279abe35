-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT strftime(CAST(purchase_month AS DATE), '%Y %b') AS month_label, CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS gross_revenue,
  count(*) AS number_of_orders
FROM v_order_revenue WHERE purchase_month IS NOT NULL GROUP BY purchase_month ORDER BY purchase_month
