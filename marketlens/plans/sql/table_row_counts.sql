-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT 'customers' AS components, (SELECT count(*) FROM dim_customers) AS counts
UNION ALL SELECT 'sellers', (SELECT count(*) FROM dim_sellers)
UNION ALL SELECT 'products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM fact_orders)
UNION ALL SELECT 'items', (SELECT count(*) FROM fact_order_items)
UNION ALL SELECT 'payments', (SELECT count(*) FROM fact_payments)
UNION ALL SELECT 'reviews', (SELECT count(*) FROM fact_reviews)
