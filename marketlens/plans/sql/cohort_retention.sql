-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, pm AS (
  SELECT DISTINCT customer_unique_id, strftime(purchase_ts, '%Y-%m-01') AS month FROM v_customer_orders),
cohorts AS (SELECT customer_unique_id, min(month) AS cohort_month FROM pm GROUP BY 1),
sized AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
act AS (
  SELECT c.cohort_month,
         CAST((year(CAST(pm.month AS DATE)) - year(CAST(c.cohort_month AS DATE))) * 12
              + month(CAST(pm.month AS DATE)) - month(CAST(c.cohort_month AS DATE)) AS INTEGER) AS month_offset,
         count(*) AS active_customers
  FROM pm JOIN cohorts c ON pm.customer_unique_id = c.customer_unique_id GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active_customers,
  CAST(CASE WHEN (s.cohort_size) <> 0 THEN sign(CAST(round((100 * (a.active_customers)) * 100) AS HUGEINT)) * sign(CAST(round((s.cohort_size) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (a.active_customers)) * 100) AS HUGEINT)) + abs(CAST(round((s.cohort_size) * 100) AS HUGEINT))) // (2 * abs(CAST(round((s.cohort_size) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS retention_pct
FROM act a JOIN sized s ON a.cohort_month = s.cohort_month
