-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT CAST(CASE WHEN (count(gross_revenue)) <> 0 THEN sign(CAST(round((sum(gross_revenue)) * 100) AS HUGEINT)) * sign(CAST(round((count(gross_revenue)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(gross_revenue)) * 100) AS HUGEINT)) + abs(CAST(round((count(gross_revenue)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(gross_revenue)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_order_value FROM v_order_revenue
