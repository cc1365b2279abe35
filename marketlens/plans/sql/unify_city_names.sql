-- DuckDB: appended to star_schema.sql, over the staging tables as views.
, exported AS (
  SELECT customer_state AS state, customer_city AS city, customer_zip_code_prefix AS zip FROM (SELECT DISTINCT * FROM stg_customers)
  UNION ALL
  SELECT seller_state, seller_city, seller_zip_code_prefix FROM (SELECT DISTINCT * FROM stg_sellers)),
names AS (
  SELECT *, regexp_replace(strip_accents(lower(city)), '[^\p{L}\p{Nd}]', '', 'g') AS core
  FROM exported WHERE state <> '' AND city <> ''),
cores AS (SELECT DISTINCT state, zip, core FROM names WHERE core <> ''),
links AS (
  SELECT DISTINCT a.state, a.core, b.core AS other
  FROM cores a JOIN cores b ON a.state = b.state AND a.zip = b.zip AND a.zip <> '' AND levenshtein(a.core, b.core) <= 1),
reached AS (
  WITH RECURSIVE chain AS (
    SELECT DISTINCT state, core, core AS other FROM cores
    UNION
    SELECT c.state, c.core, l.other FROM chain c JOIN links l ON l.state = c.state AND l.core = c.other)
  SELECT state, core, min(other) AS place FROM chain GROUP BY state, core),
spellings AS (
  SELECT state, city, place, count(*) AS row_count FROM names JOIN reached USING (state, core) GROUP BY state, city, place)
SELECT state, city, row_count,
  first_value(city) OVER (PARTITION BY state, place ORDER BY row_count DESC, city) AS unified_city
FROM spellings
