-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT strftime(o.purchase_ts, '%Y-%m-01') AS month, ci.category, count(DISTINCT ci.order_id) AS orders,
  CAST(sum(ci.price + ci.freight_value) AS DECIMAL(22,2)) AS gross_revenue
FROM category_items ci JOIN fact_orders o ON ci.order_id = o.order_id WHERE o.purchase_ts IS NOT NULL
GROUP BY 1, 2
