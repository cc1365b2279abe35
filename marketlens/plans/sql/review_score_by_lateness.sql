-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT m.is_late, count(*) AS reviewed_orders, CAST(CASE WHEN (count(r.review_score)) <> 0 THEN sign(CAST(round((sum(r.review_score)) * 100) AS HUGEINT)) * sign(CAST(round((count(r.review_score)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(r.review_score)) * 100) AS HUGEINT)) + abs(CAST(round((count(r.review_score)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(r.review_score)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_review_score
FROM v_delivery_metrics m JOIN fact_reviews r ON m.order_id = r.order_id
WHERE m.delivered_ts IS NOT NULL GROUP BY m.is_late ORDER BY m.is_late NULLS FIRST
