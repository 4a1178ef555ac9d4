-- Fourth-quarter values: annual value minus the nine-month value whose period
-- ends three calendar months earlier, over restatement-resolved income values.
WITH resolved AS (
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
), income AS (
    SELECT * FROM resolved
    WHERE statement = 'INCOME STATEMENTS' AND metric IN ('revenue', 'operating_income', 'net_income')
)
SELECT a.cik, a.metric, a.date, a.value AS annual_value, n.value AS nine_month_value,
       a.value - n.value AS q4_value
FROM income a JOIN income n
  ON a.cik = n.cik AND a.metric = n.metric
 AND n.date = last_day(a.date - INTERVAL 3 MONTH)
WHERE a.duration_months = 12 AND n.duration_months = 9
