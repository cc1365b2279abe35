-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, ps AS (SELECT seller_id, sum(price + freight_value) AS gross FROM fact_order_items GROUP BY 1),
rk AS (
  SELECT seller_id, gross, row_number() OVER (ORDER BY gross DESC, seller_id) AS seller_rank,
         sum(gross) OVER (ORDER BY gross DESC, seller_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM ps)
SELECT seller_id, seller_rank, CAST(gross AS DECIMAL(22,2)) AS gross_revenue, CAST(CASE WHEN ((SELECT sum(gross) FROM ps)) <> 0 THEN sign(CAST(round((100 * (cum)) * 100) AS HUGEINT)) * sign(CAST(round(((SELECT sum(gross) FROM ps)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (cum)) * 100) AS HUGEINT)) + abs(CAST(round(((SELECT sum(gross) FROM ps)) * 100) AS HUGEINT))) // (2 * abs(CAST(round(((SELECT sum(gross) FROM ps)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS cumulative_share_pct
FROM rk
