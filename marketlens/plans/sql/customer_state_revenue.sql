-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT c.state, count(*) AS orders, count(DISTINCT c.customer_unique_id) AS customers,
  CAST(sum(r.gross_revenue) AS DECIMAL(22,2)) AS gross_revenue, CAST(CASE WHEN (count(r.gross_revenue)) <> 0 THEN sign(CAST(round((sum(r.gross_revenue)) * 100) AS HUGEINT)) * sign(CAST(round((count(r.gross_revenue)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(r.gross_revenue)) * 100) AS HUGEINT)) + abs(CAST(round((count(r.gross_revenue)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(r.gross_revenue)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_order_value
FROM v_order_revenue r JOIN dim_customers c ON r.customer_id = c.customer_id GROUP BY c.state
