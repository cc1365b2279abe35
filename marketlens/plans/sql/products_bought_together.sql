-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, held AS (SELECT DISTINCT order_id, product_id FROM fact_order_items),
counts AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, x.n AS orders_a, y.n AS orders_b,
  CAST(count(*) * (SELECT count(DISTINCT order_id) FROM fact_order_items) AS DOUBLE) / (x.n * y.n) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts x ON x.product_id = a.product_id JOIN counts y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id, x.n, y.n
