-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, lagged AS (
  SELECT review_score, date_sub('hour', CAST(review_created_date AS TIMESTAMP), review_answer_ts) AS lag_hours
  FROM fact_reviews WHERE review_created_date IS NOT NULL AND review_answer_ts IS NOT NULL)
SELECT review_score, count(*) AS reviews, CAST(CASE WHEN (count(lag_hours)) <> 0 THEN sign(CAST(round((sum(lag_hours)) * 100) AS HUGEINT)) * sign(CAST(round((count(lag_hours)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((sum(lag_hours)) * 100) AS HUGEINT)) + abs(CAST(round((count(lag_hours)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(lag_hours)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS avg_lag_hours, max(lag_hours) AS max_lag_hours
FROM lagged GROUP BY review_score
