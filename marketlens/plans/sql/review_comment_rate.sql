-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, commented AS (
  SELECT NULLIF(review_id, '') AS review_id,
         bool_or(coalesce(review_comment_title, '') <> '' OR coalesce(review_comment_message, '') <> '') AS commented
  FROM stg_reviews GROUP BY 1)
SELECT r.review_score, count(*) AS reviews, count(CASE WHEN c.commented THEN 1 END) AS commented_reviews,
  CAST(CASE WHEN (count(*)) <> 0 THEN sign(CAST(round((100 * (count(CASE WHEN c.commented THEN 1 END))) * 100) AS HUGEINT)) * sign(CAST(round((count(*)) * 100) AS HUGEINT)) * ((200 * abs(CAST(round((100 * (count(CASE WHEN c.commented THEN 1 END))) * 100) AS HUGEINT)) + abs(CAST(round((count(*)) * 100) AS HUGEINT))) // (2 * abs(CAST(round((count(*)) * 100) AS HUGEINT)))) * 0.01 END AS DECIMAL(22,2)) AS comment_rate_pct
FROM fact_reviews r LEFT JOIN commented c ON r.review_id = c.review_id GROUP BY r.review_score
