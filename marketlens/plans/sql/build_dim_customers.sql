-- DuckDB oracle: appended to star_schema.sql, over the staging tables as views.
SELECT * FROM t_customers
