-- Fact cells with text but no readable amount, one row per table, column and metric.
SELECT DISTINCT table_name, col_pos, metric, cik, label, value_text, value_type
FROM statement_facts
WHERE value_text IS NOT NULL AND value IS NULL
