-- Restated periods: groups with two or more distinct values, with the values of
-- the earliest and the latest filing.
WITH rows AS (
    SELECT cik, upper(trim(short_name)) AS statement, date, duration_months, metric, value,
           filing_number, filing_date, row_pos
    FROM statement_facts WHERE date IS NOT NULL AND value IS NOT NULL
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY cik, statement, date, duration_months, metric
                           ORDER BY filing_date, filing_number, row_pos) AS first_rn,
        row_number() OVER (PARTITION BY cik, statement, date, duration_months, metric
                           ORDER BY filing_date DESC, filing_number DESC, row_pos) AS last_rn
    FROM rows
), agg AS (
    SELECT cik, statement, date, duration_months, metric,
           count(DISTINCT value) AS n_values, count(DISTINCT filing_number) AS n_filings,
           max(value) FILTER (WHERE first_rn = 1) AS first_value,
           max(filing_number) FILTER (WHERE first_rn = 1) AS first_filing_number,
           max(value) FILTER (WHERE last_rn = 1) AS latest_value,
           max(filing_number) FILTER (WHERE last_rn = 1) AS latest_filing_number
    FROM ranked GROUP BY cik, statement, date, duration_months, metric
)
SELECT cik, statement, date, duration_months, metric, first_value, first_filing_number,
       latest_value, latest_filing_number, n_values, n_filings
FROM agg WHERE n_values >= 2
