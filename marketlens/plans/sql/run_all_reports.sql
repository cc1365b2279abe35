-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT 'table_row_counts' AS report_name, CAST(7 AS BIGINT) AS row_count
UNION ALL SELECT 'orders_by_status', (SELECT count(DISTINCT order_status) FROM fact_orders)
UNION ALL SELECT 'monthly_revenue', (SELECT count(DISTINCT purchase_month) FROM v_order_revenue)
UNION ALL SELECT 'average_order_value', 1
UNION ALL SELECT 'median_order_value', 1
UNION ALL SELECT 'top_categories', (SELECT least(15, count(DISTINCT category)) FROM category_items)
UNION ALL SELECT 'revenue_by_payment_type', (SELECT count(DISTINCT coalesce(p.primary_payment_type, '<null>')) FROM v_order_revenue r JOIN v_order_payments p ON r.order_id = p.order_id)
UNION ALL SELECT 'revenue_growth_mom', (SELECT count(DISTINCT purchase_month) FROM v_order_revenue WHERE purchase_month < '2018-09-01')
UNION ALL SELECT 'fulfillment_funnel', 1
UNION ALL SELECT 'monthly_funnel', (SELECT count(DISTINCT strftime(purchase_ts, '%Y-%m-01')) FROM fact_orders WHERE purchase_ts IS NOT NULL)
UNION ALL SELECT 'repeat_customer_rate', 1
UNION ALL SELECT 'top_customers', (SELECT least(20, count(DISTINCT c.customer_unique_id)) FROM v_order_revenue r JOIN dim_customers c ON r.customer_id = c.customer_id)
UNION ALL SELECT 'review_score_by_lateness', (SELECT count(DISTINCT coalesce(m.is_late, -1)) FROM v_delivery_metrics m JOIN fact_reviews r ON m.order_id = r.order_id WHERE m.delivered_ts IS NOT NULL)
UNION ALL SELECT 'review_score_by_delivery_time', (SELECT count(DISTINCT CASE WHEN m.days_purchase_to_delivery <= 3 THEN 0 WHEN m.days_purchase_to_delivery <= 7 THEN 1 WHEN m.days_purchase_to_delivery <= 14 THEN 2 ELSE 3 END) FROM v_delivery_metrics m JOIN fact_reviews r ON m.order_id = r.order_id WHERE m.days_purchase_to_delivery IS NOT NULL)
