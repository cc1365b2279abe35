-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT category, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(22,2)) AS items_revenue,
  CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_revenue, CAST(sum(price + freight_value) AS DECIMAL(22,2)) AS gross_revenue
FROM category_items GROUP BY category
