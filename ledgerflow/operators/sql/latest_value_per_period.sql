-- Restatement-resolved values: per company, statement, period and metric, the
-- value of the latest filing (lowest row position within it) and the number of
-- filings reporting the period.
WITH rows AS (
    SELECT cik, upper(trim(short_name)) AS statement, date, duration_months, metric, value,
           filing_number, filing_date, row_pos
    FROM statement_facts WHERE date IS NOT NULL AND value IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cik, statement, date, duration_months, metric
                                 ORDER BY filing_date DESC, filing_number DESC, row_pos) AS rn,
           count(DISTINCT filing_number) OVER (PARTITION BY cik, statement, date, duration_months, metric) AS n_filings
    FROM rows
)
SELECT cik, statement, date, duration_months, metric, value, filing_number, n_filings
FROM ranked WHERE rn = 1
