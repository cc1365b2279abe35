-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT 'v_order_revenue' AS view_name, (SELECT count(*) FROM v_order_revenue) AS row_count
UNION ALL SELECT 'v_order_payments', (SELECT count(*) FROM v_order_payments)
UNION ALL SELECT 'v_customer_orders', (SELECT count(*) FROM v_customer_orders)
UNION ALL SELECT 'v_delivery_metrics', (SELECT count(*) FROM v_delivery_metrics)
UNION ALL SELECT 'v_kpi', CAST(1 AS BIGINT)
UNION ALL SELECT 'v_monthly_perf', (SELECT count(DISTINCT purchase_month) FROM order_facts WHERE purchase_ts IS NOT NULL)
UNION ALL SELECT 'v_category_perf', (SELECT count(DISTINCT category) FROM category_items)
UNION ALL SELECT 'v_delivery_review', (SELECT count(*) FROM v_delivery_metrics m WHERE m.days_purchase_to_delivery IS NOT NULL AND m.order_id IN (SELECT order_id FROM fact_reviews))
