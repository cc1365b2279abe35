-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS rows_written, (SELECT count(*) FROM d_customers) - (SELECT count(*) FROM dim_customers) AS rows_rejected
UNION ALL
SELECT 'dim_products' AS table_name, (SELECT count(*) FROM dim_products) AS rows_written, (SELECT count(*) FROM d_products) - (SELECT count(*) FROM dim_products) AS rows_rejected
UNION ALL
SELECT 'dim_sellers' AS table_name, (SELECT count(*) FROM dim_sellers) AS rows_written, (SELECT count(*) FROM d_sellers) - (SELECT count(*) FROM dim_sellers) AS rows_rejected
UNION ALL
SELECT 'fact_orders' AS table_name, (SELECT count(*) FROM fact_orders) AS rows_written, (SELECT count(*) FROM d_orders) - (SELECT count(*) FROM fact_orders) AS rows_rejected
UNION ALL
SELECT 'fact_order_items' AS table_name, (SELECT count(*) FROM fact_order_items) AS rows_written, (SELECT count(*) FROM d_items) - (SELECT count(*) FROM fact_order_items) AS rows_rejected
UNION ALL
SELECT 'fact_payments' AS table_name, (SELECT count(*) FROM fact_payments) AS rows_written, (SELECT count(*) FROM d_payments) - (SELECT count(*) FROM fact_payments) AS rows_rejected
UNION ALL
SELECT 'fact_reviews' AS table_name, (SELECT count(*) FROM fact_reviews) AS rows_written, (SELECT count(*) FROM d_reviews) - (SELECT count(*) FROM fact_reviews) AS rows_rejected
