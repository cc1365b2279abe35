-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, bucketed AS (
  SELECT CASE WHEN m.days_purchase_to_delivery <= 3 THEN '0-3 days' WHEN m.days_purchase_to_delivery <= 7 THEN '4-7 days'
              WHEN m.days_purchase_to_delivery <= 14 THEN '8-14 days' ELSE '15+ days' END AS delivery_bucket,
         r.review_score
  FROM v_delivery_metrics m JOIN fact_reviews r ON m.order_id = r.order_id
  WHERE m.days_purchase_to_delivery IS NOT NULL)
SELECT delivery_bucket, count(*) AS reviewed_orders, CAST(CASE WHEN (count(review_score)) <> 0 THEN sign(CAST(round((sum(review_score)) * 100) AS HUGEINT)) * sign(CAST(round((count(review_score)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(review_score)) * 100) AS HUGEINT)) + abs(CAST(round((count(review_score)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(review_score)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_review_score
FROM bucketed GROUP BY delivery_bucket
ORDER BY list_position(['0-3 days', '4-7 days', '8-14 days', '15+ days'], delivery_bucket)
