-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT category, count(DISTINCT product_id) AS products, count(*) AS units,
  CAST(CASE WHEN (count(weight_g)) <> 0 THEN sign(CAST(round((sum(weight_g)) * 100) AS HUGEINT)) * sign(CAST(round((count(weight_g)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(weight_g)) * 100) AS HUGEINT)) + abs(CAST(round((count(weight_g)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(weight_g)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_weight_g, CAST(CASE WHEN (count(freight_value)) <> 0 THEN sign(CAST(round((sum(freight_value)) * 100) AS HUGEINT)) * sign(CAST(round((count(freight_value)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(freight_value)) * 100) AS HUGEINT)) + abs(CAST(round((count(freight_value)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(freight_value)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_freight,
  CAST(CASE WHEN (sum(price + freight_value)) <> 0 THEN sign(CAST(round((100 * (sum(freight_value))) * 100) AS HUGEINT)) * sign(CAST(round((sum(price + freight_value)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (sum(freight_value))) * 100) AS HUGEINT)) + abs(CAST(round((sum(price + freight_value)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((sum(price + freight_value)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS freight_share_pct
FROM category_items GROUP BY category
