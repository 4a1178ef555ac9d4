-- Use of each metric name per statement kind over distinct fact rows.
WITH rows AS (
    SELECT DISTINCT * FROM statement_facts
)
SELECT upper(trim(short_name)) AS statement,
       metric,
       count(DISTINCT cik) AS n_companies,
       count(DISTINCT table_name) AS n_tables,
       count(value) AS n_values,
       min(date) AS first_date,
       max(date) AS last_date,
       CAST(count(DISTINCT value_type) AS INTEGER) AS n_types
FROM rows
GROUP BY upper(trim(short_name)), metric
