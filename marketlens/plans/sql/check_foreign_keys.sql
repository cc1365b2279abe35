-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT 'fact_orders' AS table_name, 'customer_id' AS column_name, 'dim_customers' AS parent_table, (SELECT count(*) FROM t_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM t_customers WHERE customer_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'order_id' AS column_name, 'fact_orders' AS parent_table, (SELECT count(*) FROM t_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM t_orders WHERE order_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'product_id' AS column_name, 'dim_products' AS parent_table, (SELECT count(*) FROM t_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM t_products WHERE product_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'fact_order_items' AS table_name, 'seller_id' AS column_name, 'dim_sellers' AS parent_table, (SELECT count(*) FROM t_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM t_sellers WHERE seller_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'fact_payments' AS table_name, 'order_id' AS column_name, 'fact_orders' AS parent_table, (SELECT count(*) FROM t_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM t_orders WHERE order_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'fact_reviews' AS table_name, 'order_id' AS column_name, 'fact_orders' AS parent_table, (SELECT count(*) FROM t_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM t_orders WHERE order_id IS NOT NULL)) AS violations
