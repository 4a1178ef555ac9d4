-- Distinct stored fact rows (equal in every column, NULLs equal) with the
-- number of stored copies each stands for.
SELECT table_name, col_pos, metric, cik, filing_number, date, duration_months,
       value_text, value, signed_value, value_type, n_copies
FROM (
    SELECT *, count(*) AS n_copies
    FROM statement_facts
    GROUP BY ALL
)
