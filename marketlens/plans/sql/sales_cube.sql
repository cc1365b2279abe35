-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, sold AS (
  SELECT strftime(o.purchase_ts, '%Y-%m-01') AS month, coalesce(p.category_en, p.category_pt, 'Unknown') AS category,
    c.state, o.order_id, c.customer_unique_id, i.price + i.freight_value AS revenue
  FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id JOIN dim_products p ON p.product_id = i.product_id
  JOIN dim_customers c ON c.customer_id = o.customer_id WHERE o.purchase_ts IS NOT NULL)
SELECT CASE grouping(month, category, state) WHEN 0 THEN 'month,category,state' WHEN 1 THEN 'month,category'
    WHEN 2 THEN 'month,state' WHEN 4 THEN 'category,state' WHEN 3 THEN 'month' WHEN 5 THEN 'category'
    WHEN 6 THEN 'state' ELSE 'all' END AS level, month, category, state,
  count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers, count(*) AS items,
  CAST(sum(revenue) AS DECIMAL(22,2)) AS gross_revenue
FROM sold GROUP BY CUBE (month, category, state) HAVING count(*) > 0
