-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT p.primary_payment_type AS payment_type, count(*) AS orders,
  CAST(sum(r.gross_revenue) AS DECIMAL(22,2)) AS gross_revenue, CAST(CASE WHEN (count(r.gross_revenue)) <> 0 THEN sign(CAST(round((sum(r.gross_revenue)) * 100) AS HUGEINT)) * sign(CAST(round((count(r.gross_revenue)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(r.gross_revenue)) * 100) AS HUGEINT)) + abs(CAST(round((count(r.gross_revenue)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(r.gross_revenue)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS aov
FROM v_order_revenue r JOIN v_order_payments p ON r.order_id = p.order_id
GROUP BY p.primary_payment_type ORDER BY gross_revenue DESC, payment_type NULLS FIRST
