-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, per_person AS (SELECT customer_unique_id, count(*) AS orders FROM v_customer_orders GROUP BY 1)
SELECT count(*) AS customers, count_if(orders = 1) AS one_time_customers, count_if(orders >= 2) AS repeat_customers,
  CAST(CASE WHEN (count(*)) <> 0 THEN sign(CAST(round((100 * (count_if(orders >= 2))) * 100) AS HUGEINT)) * sign(CAST(round((count(*)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (count_if(orders >= 2))) * 100) AS HUGEINT)) + abs(CAST(round((count(*)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(*)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS repeat_rate_pct
FROM per_person
