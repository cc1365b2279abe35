-- The star schema over the staging tables, in DuckDB SQL, as common table
-- expressions: typed tables (t_*), de-duplicated (d_*), the kept tables
-- (dim_*, fact_*) after not-null, primary-key and foreign-key enforcement.
-- It states independently what the Spark plans compute; query files append
-- further expressions (starting with a comma) and a final SELECT.
WITH
t_customers AS (
  SELECT DISTINCT
    NULLIF(customer_id, '') AS customer_id,
    NULLIF(customer_unique_id, '') AS customer_unique_id,
    CASE WHEN regexp_full_match(customer_zip_code_prefix, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(customer_zip_code_prefix AS DECIMAL(38,10)), 0) AS INTEGER) END AS zip_prefix,
    NULLIF(customer_city, '') AS city,
    NULLIF(customer_state, '') AS state
  FROM stg_customers),
t_sellers AS (
  SELECT
    NULLIF(seller_id, '') AS seller_id,
    CASE WHEN regexp_full_match(seller_zip_code_prefix, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(seller_zip_code_prefix AS DECIMAL(38,10)), 0) AS INTEGER) END AS zip_prefix,
    NULLIF(seller_city, '') AS city,
    NULLIF(seller_state, '') AS state
  FROM stg_sellers),
t_translation AS (
  SELECT NULLIF(product_category_name, '') AS category_pt,
         NULLIF(product_category_name_english, '') AS category_en
  FROM stg_category_translation
  WHERE NULLIF(product_category_name, '') IS NOT NULL),
t_products AS (
  SELECT
    NULLIF(p.product_id, '') AS product_id,
    NULLIF(p.product_category_name, '') AS category_pt,
    tr.category_en AS category_en,
    CASE WHEN regexp_full_match(p.product_weight_g, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(p.product_weight_g AS DECIMAL(38,10)), 0) AS INTEGER) END AS weight_g,
    CASE WHEN regexp_full_match(p.product_length_cm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(p.product_length_cm AS DECIMAL(38,10)), 0) AS INTEGER) END AS length_cm,
    CASE WHEN regexp_full_match(p.product_height_cm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(p.product_height_cm AS DECIMAL(38,10)), 0) AS INTEGER) END AS height_cm,
    CASE WHEN regexp_full_match(p.product_width_cm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(p.product_width_cm AS DECIMAL(38,10)), 0) AS INTEGER) END AS width_cm
  FROM stg_products p
  LEFT JOIN t_translation tr ON NULLIF(p.product_category_name, '') = tr.category_pt),
t_orders AS (
  SELECT
    NULLIF(order_id, '') AS order_id,
    NULLIF(customer_id, '') AS customer_id,
    NULLIF(order_status, '') AS order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_ts,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved_ts,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS carrier_ts,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_ts,
    CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS estimated_delivery_date
  FROM stg_orders),
t_items AS (
  SELECT
    NULLIF(order_id, '') AS order_id,
    CASE WHEN regexp_full_match(order_item_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(order_item_id AS DECIMAL(38,10)), 0) AS INTEGER) END AS order_item_id,
    NULLIF(product_id, '') AS product_id,
    NULLIF(seller_id, '') AS seller_id,
    CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_ts,
    CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(price AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_full_match(freight_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(freight_value AS DECIMAL(10,2)) END AS freight_value
  FROM stg_order_items),
t_payments AS (
  SELECT
    NULLIF(order_id, '') AS order_id,
    CASE WHEN regexp_full_match(payment_sequential, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(payment_sequential AS DECIMAL(38,10)), 0) AS INTEGER) END AS payment_seq,
    NULLIF(payment_type, '') AS payment_type,
    CASE WHEN regexp_full_match(payment_installments, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(payment_installments AS DECIMAL(38,10)), 0) AS INTEGER) END AS installments,
    CASE WHEN regexp_full_match(payment_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(payment_value AS DECIMAL(12,2)) END AS payment_value
  FROM stg_payments),
t_review_rows AS (
  SELECT
    NULLIF(review_id, '') AS review_id,
    NULLIF(order_id, '') AS order_id,
    CASE WHEN regexp_full_match(review_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(ROUND(TRY_CAST(review_score AS DECIMAL(38,10)), 0) AS INTEGER) END AS review_score,
    CAST(CASE WHEN regexp_full_match(substr(review_creation_date, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(substr(review_creation_date, 1, 19), '%Y-%m-%d %H:%M:%S') END AS DATE) AS review_created_date,
    CASE WHEN regexp_full_match(substr(review_answer_timestamp, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(substr(review_answer_timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS review_answer_ts
  FROM stg_reviews),
t_reviews AS (
  SELECT review_id, max(order_id) AS order_id, max(review_score) AS review_score,
         max(review_created_date) AS review_created_date, max(review_answer_ts) AS review_answer_ts
  FROM t_review_rows GROUP BY review_id),
d_customers AS (SELECT DISTINCT * FROM t_customers),
d_products AS (SELECT DISTINCT * FROM t_products),
d_sellers AS (SELECT DISTINCT * FROM t_sellers),
d_orders AS (SELECT DISTINCT * FROM t_orders),
d_items AS (SELECT DISTINCT * FROM t_items),
d_payments AS (SELECT DISTINCT * FROM t_payments),
d_reviews AS (SELECT DISTINCT * FROM t_reviews),
u_customers AS (
  SELECT * EXCLUDE (holders) FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS holders FROM d_customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL) WHERE holders = 1),
u_products AS (
  SELECT * EXCLUDE (holders) FROM (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM d_products
    WHERE product_id IS NOT NULL) WHERE holders = 1),
u_sellers AS (
  SELECT * EXCLUDE (holders) FROM (
    SELECT *, count(*) OVER (PARTITION BY seller_id) AS holders FROM d_sellers
    WHERE seller_id IS NOT NULL) WHERE holders = 1),
u_orders AS (
  SELECT * EXCLUDE (holders) FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS holders FROM d_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL) WHERE holders = 1),
u_items AS (
  SELECT * EXCLUDE (holders) FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS holders FROM d_items
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
      AND seller_id IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL) WHERE holders = 1),
u_payments AS (
  SELECT * EXCLUDE (holders) FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, payment_seq) AS holders FROM d_payments
    WHERE order_id IS NOT NULL AND payment_seq IS NOT NULL AND payment_value IS NOT NULL) WHERE holders = 1),
u_reviews AS (
  SELECT * EXCLUDE (holders) FROM (
    SELECT *, count(*) OVER (PARTITION BY review_id) AS holders FROM d_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL) WHERE holders = 1),
dim_customers AS (SELECT * FROM u_customers),
dim_products AS (SELECT * FROM u_products),
dim_sellers AS (SELECT * FROM u_sellers),
fact_orders AS (
  SELECT * FROM u_orders WHERE customer_id IN (SELECT customer_id FROM dim_customers)),
fact_order_items AS (
  SELECT * FROM u_items
  WHERE order_id IN (SELECT order_id FROM fact_orders)
    AND product_id IN (SELECT product_id FROM dim_products)
    AND seller_id IN (SELECT seller_id FROM dim_sellers)),
fact_payments AS (
  SELECT * FROM u_payments WHERE order_id IN (SELECT order_id FROM fact_orders)),
fact_reviews AS (
  SELECT * FROM u_reviews WHERE order_id IN (SELECT order_id FROM fact_orders)),
-- Rounding of a / b to two places, half away from zero, in whole hundredths.
order_facts AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.purchase_ts, o.approved_ts, o.carrier_ts,
         o.delivered_ts, o.estimated_delivery_date,
         CAST(o.purchase_ts AS DATE) AS purchase_date,
         strftime(o.purchase_ts, '%Y-%m-01') AS purchase_month,
         i.items_revenue, i.freight_revenue, i.gross_revenue, i.items_count,
         date_sub('day', o.purchase_ts, o.delivered_ts) AS days_purchase_to_delivery,
         CAST(CAST(o.delivered_ts AS DATE) > o.estimated_delivery_date AS INTEGER) AS is_late
  FROM fact_orders o
  JOIN (SELECT order_id, sum(price) AS items_revenue, sum(freight_value) AS freight_revenue,
               sum(price + freight_value) AS gross_revenue, count(*) AS items_count
        FROM fact_order_items GROUP BY order_id) i ON o.order_id = i.order_id),
v_order_revenue AS (
  SELECT order_id, customer_id, order_status, purchase_ts, purchase_date, purchase_month,
         items_revenue, freight_revenue, gross_revenue, items_count
  FROM order_facts),
v_delivery_metrics AS (
  SELECT order_id, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_delivery_date,
         date_sub('day', purchase_ts, delivered_ts) AS days_purchase_to_delivery,
         CAST(CAST(delivered_ts AS DATE) > estimated_delivery_date AS INTEGER) AS is_late
  FROM fact_orders),
v_order_payments AS (
  SELECT order_id, sum(payment_value) AS paid_value, max(payment_type) AS primary_payment_type,
         max(installments) AS max_installments, count(*) AS payment_records
  FROM fact_payments GROUP BY order_id),
v_customer_orders AS (
  SELECT c.customer_unique_id, o.order_id, o.purchase_ts,
         row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.purchase_ts, o.order_id) AS order_number
  FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
  WHERE o.purchase_ts IS NOT NULL),
category_items AS (
  SELECT i.*, p.category_pt, p.category_en, p.weight_g,
         coalesce(p.category_en, p.category_pt, 'Unknown') AS category
  FROM fact_order_items i JOIN dim_products p ON i.product_id = p.product_id)
