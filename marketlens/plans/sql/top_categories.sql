-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT category, CAST(sum(price) AS DECIMAL(22,2)) AS items_revenue, CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight,
  CAST(sum(price + freight_value) AS DECIMAL(22,2)) AS gross_revenue, count(DISTINCT order_id) AS orders
FROM category_items GROUP BY category ORDER BY gross_revenue DESC, category LIMIT 15
