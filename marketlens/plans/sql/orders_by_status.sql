-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT order_status, count(*) AS number_of_orders FROM fact_orders GROUP BY order_status ORDER BY number_of_orders DESC, order_status
