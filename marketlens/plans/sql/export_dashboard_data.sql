-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT 'revenue_trend' AS panel, (SELECT count(DISTINCT purchase_month) FROM order_facts WHERE purchase_ts IS NOT NULL) AS row_count
UNION ALL SELECT 'kpi_tiles', CAST(1 AS BIGINT)
UNION ALL SELECT 'delivery_vs_rating', (SELECT count(*) FROM v_delivery_metrics m WHERE m.days_purchase_to_delivery IS NOT NULL AND m.order_id IN (SELECT order_id FROM fact_reviews))
UNION ALL SELECT 'created_vs_delivered', (SELECT count(DISTINCT purchase_month) FROM order_facts WHERE purchase_ts IS NOT NULL)
UNION ALL SELECT 'top_categories', (SELECT count(DISTINCT category) FROM category_items)
