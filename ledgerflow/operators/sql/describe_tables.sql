-- Schema listing of every normalized table: the period axis column, then one
-- column per metric in order of first appearance.
WITH axis AS (
    SELECT table_name, 0 AS cid,
           CASE WHEN count(date) > 0 THEN 'date' ELSE 'name' END AS name,
           CASE WHEN count(date) > 0 THEN 'date' ELSE 'text' END AS type
    FROM statement_facts GROUP BY table_name
), metrics AS (
    SELECT table_name, metric, min(row_pos) AS first_row, max(value_type) AS type
    FROM statement_facts GROUP BY table_name, metric
)
SELECT table_name, CAST(cid AS INTEGER) AS cid, name, type FROM axis
UNION ALL
SELECT table_name,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY first_row, metric) AS INTEGER),
       metric, type
FROM metrics
