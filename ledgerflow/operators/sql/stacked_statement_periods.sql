-- Distinct dated values per company, statement kind, period and metric, with
-- the number of filings reporting each exact value.
SELECT cik, upper(trim(short_name)) AS statement, date, duration_months, metric, value,
       count(DISTINCT filing_number) AS n_filings
FROM statement_facts
WHERE date IS NOT NULL
GROUP BY cik, upper(trim(short_name)), date, duration_months, metric, value
