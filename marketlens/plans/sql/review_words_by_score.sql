-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, reviews AS (
  SELECT DISTINCT nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id, nullif(review_score, '') AS score,
    nullif(review_comment_title, '') AS title, nullif(review_comment_message, '') AS message,
    nullif(review_creation_date, '') AS created, nullif(review_answer_timestamp, '') AS answered FROM stg_reviews),
scored AS (
  SELECT CAST(round(CAST(score AS DECIMAL(38,10)), 0) AS INTEGER) AS score, list_distinct(list_transform(
    regexp_extract_all(coalesce(title, ''), '\p{L}[\p{L}\p{M}]*') || regexp_extract_all(coalesce(message, ''), '\p{L}[\p{L}\p{M}]*'),
    lambda x: lower(x))) AS words
  FROM reviews WHERE regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
SELECT word, count(*) AS reviews, CAST(((200 * sum(score) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(22,2)) AS avg_score
FROM (SELECT score, unnest(words) AS word FROM scored) GROUP BY word
