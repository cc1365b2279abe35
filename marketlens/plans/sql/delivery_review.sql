-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT m.order_id, m.days_purchase_to_delivery, m.is_late, r.review_score
FROM v_delivery_metrics m JOIN (SELECT order_id, max(review_score) AS review_score FROM fact_reviews GROUP BY order_id) r
  ON m.order_id = r.order_id
WHERE m.days_purchase_to_delivery IS NOT NULL
