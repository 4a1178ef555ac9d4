-- Every stored fact row of every table (the default when no names are given),
-- repeated rows included.
SELECT table_name, col_pos, metric, date, duration_months, value_text, value,
       signed_value, value_type
FROM statement_facts
