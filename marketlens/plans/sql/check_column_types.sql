-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, type_rows AS (
SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_customers WHERE length(customer_id) > 64) AS violations
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_unique_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_customers WHERE length(customer_unique_id) > 64) AS violations
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_city' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_customers WHERE length(customer_city) > 64) AS violations
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_state' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_customers WHERE length(customer_state) > 2) AS violations
UNION ALL
SELECT 'stg_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_customers WHERE NOT (customer_zip_code_prefix IS NULL OR customer_zip_code_prefix = '') AND NOT coalesce(regexp_full_match(customer_zip_code_prefix, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(customer_zip_code_prefix AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_order_items' AS table_name, 'order_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_order_items WHERE length(order_id) > 64) AS violations
UNION ALL
SELECT 'stg_order_items' AS table_name, 'product_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_order_items WHERE length(product_id) > 64) AS violations
UNION ALL
SELECT 'stg_order_items' AS table_name, 'seller_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_order_items WHERE length(seller_id) > 64) AS violations
UNION ALL
SELECT 'stg_order_items' AS table_name, 'order_item_id' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_order_items WHERE NOT (order_item_id IS NULL OR order_item_id = '') AND NOT coalesce(regexp_full_match(order_item_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(order_item_id AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_order_items' AS table_name, 'shipping_limit_date' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_order_items WHERE NOT (shipping_limit_date IS NULL OR shipping_limit_date = '') AND NOT coalesce(regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_order_items' AS table_name, 'price' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_order_items WHERE NOT (price IS NULL OR price = '') AND NOT coalesce(regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(price AS DECIMAL(10,2)) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_order_items' AS table_name, 'freight_value' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_order_items WHERE NOT (freight_value IS NULL OR freight_value = '') AND NOT coalesce(regexp_full_match(freight_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(freight_value AS DECIMAL(10,2)) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_orders WHERE length(order_id) > 64) AS violations
UNION ALL
SELECT 'stg_orders' AS table_name, 'customer_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_orders WHERE length(customer_id) > 64) AS violations
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_status' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_orders WHERE length(order_status) > 32) AS violations
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_orders WHERE NOT (order_purchase_timestamp IS NULL OR order_purchase_timestamp = '') AND NOT coalesce(regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_approved_at' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_orders WHERE NOT (order_approved_at IS NULL OR order_approved_at = '') AND NOT coalesce(regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_orders WHERE NOT (order_delivered_carrier_date IS NULL OR order_delivered_carrier_date = '') AND NOT coalesce(regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_orders WHERE NOT (order_delivered_customer_date IS NULL OR order_delivered_customer_date = '') AND NOT coalesce(regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_orders WHERE NOT (order_estimated_delivery_date IS NULL OR order_estimated_delivery_date = '') AND NOT coalesce(regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_payments' AS table_name, 'order_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_payments WHERE length(order_id) > 64) AS violations
UNION ALL
SELECT 'stg_payments' AS table_name, 'payment_type' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_payments WHERE length(payment_type) > 32) AS violations
UNION ALL
SELECT 'stg_payments' AS table_name, 'payment_sequential' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_payments WHERE NOT (payment_sequential IS NULL OR payment_sequential = '') AND NOT coalesce(regexp_full_match(payment_sequential, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(payment_sequential AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_payments' AS table_name, 'payment_installments' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_payments WHERE NOT (payment_installments IS NULL OR payment_installments = '') AND NOT coalesce(regexp_full_match(payment_installments, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(payment_installments AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_payments' AS table_name, 'payment_value' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_payments WHERE NOT (payment_value IS NULL OR payment_value = '') AND NOT coalesce(regexp_full_match(payment_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(payment_value AS DECIMAL(12,2)) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_products' AS table_name, 'product_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_products WHERE length(product_id) > 64) AS violations
UNION ALL
SELECT 'stg_products' AS table_name, 'product_category_name' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_products WHERE length(product_category_name) > 128) AS violations
UNION ALL
SELECT 'stg_products' AS table_name, 'product_weight_g' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_products WHERE NOT (product_weight_g IS NULL OR product_weight_g = '') AND NOT coalesce(regexp_full_match(product_weight_g, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(product_weight_g AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_products' AS table_name, 'product_length_cm' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_products WHERE NOT (product_length_cm IS NULL OR product_length_cm = '') AND NOT coalesce(regexp_full_match(product_length_cm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(product_length_cm AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_products' AS table_name, 'product_height_cm' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_products WHERE NOT (product_height_cm IS NULL OR product_height_cm = '') AND NOT coalesce(regexp_full_match(product_height_cm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(product_height_cm AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_products' AS table_name, 'product_width_cm' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_products WHERE NOT (product_width_cm IS NULL OR product_width_cm = '') AND NOT coalesce(regexp_full_match(product_width_cm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(product_width_cm AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_reviews WHERE length(review_id) > 64) AS violations
UNION ALL
SELECT 'stg_reviews' AS table_name, 'order_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_reviews WHERE length(order_id) > 64) AS violations
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_score' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_reviews WHERE NOT (review_score IS NULL OR review_score = '') AND NOT coalesce(regexp_full_match(review_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(review_score AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_creation_date' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_reviews WHERE NOT (review_creation_date IS NULL OR review_creation_date = '') AND NOT coalesce(regexp_full_match(substr(review_creation_date, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(substr(review_creation_date, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_reviews WHERE NOT (review_answer_timestamp IS NULL OR review_answer_timestamp = '') AND NOT coalesce(regexp_full_match(substr(review_answer_timestamp, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(substr(review_answer_timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS violations
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_id' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_sellers WHERE length(seller_id) > 64) AS violations
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_city' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_sellers WHERE length(seller_city) > 64) AS violations
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_state' AS column_name, 'too_long' AS rule, (SELECT count(*) FROM stg_sellers WHERE length(seller_state) > 2) AS violations
UNION ALL
SELECT 'stg_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'not_convertible' AS rule, (SELECT count(*) FROM stg_sellers WHERE NOT (seller_zip_code_prefix IS NULL OR seller_zip_code_prefix = '') AND NOT coalesce(regexp_full_match(seller_zip_code_prefix, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(ROUND(TRY_CAST(seller_zip_code_prefix AS DECIMAL(38,10)), 0) AS INTEGER) IS NOT NULL, false)) AS violations)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM type_rows WHERE violations > 0
