-- Which core statements each filing holds, over the raw and normalized layers.
WITH tagged AS (
    SELECT filing_number, cik, filing_type, filing_date,
           upper(trim(short_name)) AS statement, 1 AS in_raw, 0 AS in_norm
    FROM report_cells
    UNION ALL
    SELECT filing_number, cik, filing_type, filing_date,
           upper(trim(short_name)) AS statement, 0 AS in_raw, 1 AS in_norm
    FROM statement_facts
)
SELECT filing_number,
       max(cik) AS cik,
       max(filing_type) AS filing_type,
       max(filing_date) AS filing_date,
       bool_or(statement = 'INCOME STATEMENTS') AS has_income,
       bool_or(statement = 'CASH FLOWS STATEMENTS') AS has_cash_flows,
       bool_or(statement = 'BALANCE SHEETS') AS has_balance,
       CASE WHEN max(in_raw) = 1 AND max(in_norm) = 1 THEN 'both'
            WHEN max(in_raw) = 1 THEN 'raw'
            ELSE 'normalized' END AS layer
FROM tagged
GROUP BY filing_number
