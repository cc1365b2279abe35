-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, (SELECT count(*) FROM t_customers WHERE customer_id IS NULL) AS violations
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_unique_id' AS column_name, (SELECT count(*) FROM t_customers WHERE customer_unique_id IS NULL) AS violations
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, (SELECT count(*) FROM t_products WHERE product_id IS NULL) AS violations
UNION ALL
SELECT 'dim_sellers' AS table_name, 'seller_id' AS column_name, (SELECT count(*) FROM t_sellers WHERE seller_id IS NULL) AS violations
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, (SELECT count(*) FROM t_orders WHERE order_id IS NULL) AS violations
UNION ALL
SELECT 'fact_orders' AS table_name, 'customer_id' AS column_name, (SELECT count(*) FROM t_orders WHERE customer_id IS NULL) AS violations
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_status' AS column_name, (SELECT count(*) FROM t_orders WHERE order_status IS NULL) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'order_id' AS column_name, (SELECT count(*) FROM t_items WHERE order_id IS NULL) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'order_item_id' AS column_name, (SELECT count(*) FROM t_items WHERE order_item_id IS NULL) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'product_id' AS column_name, (SELECT count(*) FROM t_items WHERE product_id IS NULL) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'seller_id' AS column_name, (SELECT count(*) FROM t_items WHERE seller_id IS NULL) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'price' AS column_name, (SELECT count(*) FROM t_items WHERE price IS NULL) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'freight_value' AS column_name, (SELECT count(*) FROM t_items WHERE freight_value IS NULL) AS violations
UNION ALL
SELECT 'fact_payments' AS table_name, 'order_id' AS column_name, (SELECT count(*) FROM t_payments WHERE order_id IS NULL) AS violations
UNION ALL
SELECT 'fact_payments' AS table_name, 'payment_seq' AS column_name, (SELECT count(*) FROM t_payments WHERE payment_seq IS NULL) AS violations
UNION ALL
SELECT 'fact_payments' AS table_name, 'payment_value' AS column_name, (SELECT count(*) FROM t_payments WHERE payment_value IS NULL) AS violations
UNION ALL
SELECT 'fact_reviews' AS table_name, 'review_id' AS column_name, (SELECT count(*) FROM t_reviews WHERE review_id IS NULL) AS violations
UNION ALL
SELECT 'fact_reviews' AS table_name, 'order_id' AS column_name, (SELECT count(*) FROM t_reviews WHERE order_id IS NULL) AS violations
