-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT strftime(purchase_ts, '%Y-%m-01') AS month, count(*) AS delivered_orders,
  CAST(CASE WHEN (count(days_purchase_to_delivery)) <> 0 THEN sign(CAST(round((sum(days_purchase_to_delivery)) * 100) AS HUGEINT)) * sign(CAST(round((count(days_purchase_to_delivery)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(days_purchase_to_delivery)) * 100) AS HUGEINT)) + abs(CAST(round((count(days_purchase_to_delivery)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(days_purchase_to_delivery)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_delivery_days,
  CAST(CASE WHEN (count(date_diff('day', CAST(delivered_ts AS DATE), estimated_delivery_date))) <> 0 THEN sign(CAST(round((sum(date_diff('day', CAST(delivered_ts AS DATE), estimated_delivery_date))) * 100) AS HUGEINT)) * sign(CAST(round((count(date_diff('day', CAST(delivered_ts AS DATE), estimated_delivery_date))) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(date_diff('day', CAST(delivered_ts AS DATE), estimated_delivery_date))) * 100) AS HUGEINT)) + abs(CAST(round((count(date_diff('day', CAST(delivered_ts AS DATE), estimated_delivery_date))) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(date_diff('day', CAST(delivered_ts AS DATE), estimated_delivery_date))) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_days_before_estimate,
  CAST(CASE WHEN (count(is_late)) <> 0 THEN sign(CAST(round((100 * (sum(is_late))) * 100) AS HUGEINT)) * sign(CAST(round((count(is_late)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (sum(is_late))) * 100) AS HUGEINT)) + abs(CAST(round((count(is_late)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(is_late)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS late_rate_pct
FROM v_delivery_metrics WHERE purchase_ts IS NOT NULL AND delivered_ts IS NOT NULL GROUP BY 1
