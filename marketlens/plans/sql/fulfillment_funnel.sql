-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, funnel_orders AS (
  SELECT o.order_id, o.purchase_ts, o.approved_ts, o.carrier_ts, o.delivered_ts,
         (r.order_id IS NOT NULL) AS reviewed
  FROM fact_orders o LEFT JOIN (SELECT DISTINCT order_id FROM fact_reviews) r ON o.order_id = r.order_id
  WHERE o.purchase_ts IS NOT NULL)
SELECT count(*) AS created_orders, CASE WHEN count(*) > 0 THEN count(approved_ts) END AS approved_orders,
  CASE WHEN count(*) > 0 THEN count(carrier_ts) END AS shipped_orders, CASE WHEN count(*) > 0 THEN count(delivered_ts) END AS delivered_orders,
  CASE WHEN count(*) > 0 THEN count_if(reviewed) END AS reviewed_orders,
  CAST(CASE WHEN (count(*)) <> 0 THEN sign(CAST(round((100 * (count(approved_ts))) * 100) AS HUGEINT)) * sign(CAST(round((count(*)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (count(approved_ts))) * 100) AS HUGEINT)) + abs(CAST(round((count(*)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(*)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS created_to_approved_pct,
  CAST(CASE WHEN (count(approved_ts)) <> 0 THEN sign(CAST(round((100 * (count(carrier_ts))) * 100) AS HUGEINT)) * sign(CAST(round((count(approved_ts)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (count(carrier_ts))) * 100) AS HUGEINT)) + abs(CAST(round((count(approved_ts)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(approved_ts)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS approved_to_shipped_pct,
  CAST(CASE WHEN (count(carrier_ts)) <> 0 THEN sign(CAST(round((100 * (count(delivered_ts))) * 100) AS HUGEINT)) * sign(CAST(round((count(carrier_ts)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (count(delivered_ts))) * 100) AS HUGEINT)) + abs(CAST(round((count(carrier_ts)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(carrier_ts)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS shipped_to_delivered_pct,
  CAST(CASE WHEN (count(delivered_ts)) <> 0 THEN sign(CAST(round((100 * (count_if(reviewed AND delivered_ts IS NOT NULL))) * 100) AS HUGEINT)) * sign(CAST(round((count(delivered_ts)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (count_if(reviewed AND delivered_ts IS NOT NULL))) * 100) AS HUGEINT)) + abs(CAST(round((count(delivered_ts)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(delivered_ts)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS delivered_to_reviewed_pct
FROM funnel_orders
