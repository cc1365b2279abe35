-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, sales AS (
  SELECT DISTINCT i.seller_id, date_trunc('month', o.purchase_ts) AS month
  FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id WHERE o.purchase_ts IS NOT NULL),
cohorts AS (SELECT seller_id, min(month) AS first_month FROM sales GROUP BY seller_id),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM cohorts GROUP BY first_month)
SELECT strftime(c.first_month, '%Y-%m-01') AS cohort_month,
  CAST(date_diff('month', c.first_month, s.month) AS INTEGER) AS month_offset, z.cohort_size, count(*) AS active_sellers,
  CAST(((20000 * count(*) + z.cohort_size) // (2 * z.cohort_size)) * 0.01 AS DECIMAL(22,2)) AS active_pct
FROM sales s JOIN cohorts c ON c.seller_id = s.seller_id JOIN sizes z ON z.first_month = c.first_month
GROUP BY c.first_month, s.month, z.cohort_size
