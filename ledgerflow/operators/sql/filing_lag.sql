-- Days from each normalized filing's latest period end to its filing date.
SELECT filing_number,
       max(cik) AS cik,
       max(filing_type) AS filing_type,
       max(filing_date) AS filing_date,
       max(date) AS period_end,
       CAST(datediff('day', max(date), max(filing_date)) AS INTEGER) AS lag_days
FROM statement_facts
WHERE date IS NOT NULL
GROUP BY filing_number
