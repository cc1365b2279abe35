-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, g AS (
  SELECT payment_type, installments, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_value) AS v
  FROM fact_payments GROUP BY 1, 2)
SELECT payment_type, installments, payments, orders, CAST(v AS DECIMAL(22,2)) AS payment_value,
  CAST(CASE WHEN ((SELECT sum(v) FROM g)) <> 0 THEN sign(CAST(round((100 * (v)) * 100) AS HUGEINT)) * sign(CAST(round(((SELECT sum(v) FROM g)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (v)) * 100) AS HUGEINT)) + abs(CAST(round(((SELECT sum(v) FROM g)) * 100) AS HUGEINT))) // (2 * abs(CAST(round(((SELECT sum(v) FROM g)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS value_share_pct FROM g
