-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT 'stg_orders' AS table_name, 8 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM stg_orders) AS row_count
UNION ALL
SELECT 'stg_order_items' AS table_name, 7 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM stg_order_items) AS row_count
UNION ALL
SELECT 'stg_payments' AS table_name, 5 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM stg_payments) AS row_count
UNION ALL
SELECT 'stg_reviews' AS table_name, 7 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM stg_reviews) AS row_count
UNION ALL
SELECT 'stg_customers' AS table_name, 5 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM stg_customers) AS row_count
UNION ALL
SELECT 'stg_products' AS table_name, 9 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM stg_products) AS row_count
UNION ALL
SELECT 'stg_sellers' AS table_name, 4 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM stg_sellers) AS row_count
UNION ALL
SELECT 'stg_category_translation' AS table_name, 2 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM stg_category_translation) AS row_count
UNION ALL
SELECT 'dim_customers' AS table_name, 5 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL
SELECT 'dim_products' AS table_name, 7 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM dim_products) AS row_count
UNION ALL
SELECT 'dim_sellers' AS table_name, 4 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM dim_sellers) AS row_count
UNION ALL
SELECT 'fact_orders' AS table_name, 8 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM fact_orders) AS row_count
UNION ALL
SELECT 'fact_order_items' AS table_name, 7 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM fact_order_items) AS row_count
UNION ALL
SELECT 'fact_payments' AS table_name, 5 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM fact_payments) AS row_count
UNION ALL
SELECT 'fact_reviews' AS table_name, 5 AS column_count, CAST(0 AS BIGINT) * (SELECT count(*) FROM fact_reviews) AS row_count
