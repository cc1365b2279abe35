-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
, rev AS (
  SELECT c.customer_unique_id, r.order_id, r.purchase_date, r.gross_revenue
  FROM v_order_revenue r JOIN dim_customers c ON r.customer_id = c.customer_id WHERE r.purchase_ts IS NOT NULL),
pp AS (
  SELECT customer_unique_id, max(purchase_date) AS last_date, count(DISTINCT order_id) AS frequency,
         CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS monetary FROM rev GROUP BY 1),
vals AS (
  SELECT customer_unique_id,
         CAST(date_diff('day', last_date, (SELECT max(last_date) FROM pp) + INTERVAL 1 DAY) AS INTEGER) AS recency_days,
         frequency, monetary, count(*) OVER () AS n FROM pp),
scored AS (
  SELECT customer_unique_id, recency_days, frequency, monetary,
    CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // n AS INTEGER) AS r_score,
    CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // n AS INTEGER) AS f_score,
    CAST(1 + (5 * (rank() OVER (ORDER BY monetary) - 1)) // n AS INTEGER) AS m_score
  FROM vals)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell FROM scored
