-- Raw statement tables with no normalized table of the same name.
SELECT DISTINCT table_name
FROM report_cells
WHERE table_name NOT IN (SELECT table_name FROM statement_facts)
