-- Non-cash working capital change from the company's previous balance date.
WITH facts AS (
    SELECT DISTINCT * FROM statement_facts
), bal AS (
    SELECT cik, filing_number, filing_date, date,
        max(value) FILTER (WHERE metric = 'total_current_assets') AS tca,
        max(value) FILTER (WHERE metric = 'total_current_liabilities') AS tcl,
        max(value) FILTER (WHERE metric = 'total_cash_cash_equivalents_and_short_term_investments') AS cash,
        max(value) FILTER (WHERE metric = 'current_portion_of_long_term_debt') AS debt
    FROM facts WHERE upper(trim(short_name)) = 'BALANCE SHEETS' AND date IS NOT NULL
    GROUP BY cik, filing_number, filing_date, date
), balances AS (
    SELECT cik, date, tca, tcl, tca - tcl AS wc, (tca - cash) - (tcl - debt) AS ncwc
    FROM (SELECT *, row_number() OVER (PARTITION BY cik, date ORDER BY filing_date DESC, filing_number DESC) AS rn
          FROM bal) WHERE rn = 1
), chained AS (
    SELECT *, lag(date) OVER (PARTITION BY cik ORDER BY date) AS previous_date,
              lag(wc) OVER (PARTITION BY cik ORDER BY date) AS prev_wc,
              lag(ncwc) OVER (PARTITION BY cik ORDER BY date) AS prev_ncwc
    FROM balances
)
SELECT cik, date, CAST(ncwc AS DECIMAL(28, 6)) AS non_cash_working_capital, previous_date,
       CAST(ncwc - prev_ncwc AS DECIMAL(28, 6)) AS change_in_non_cash_working_capital
FROM chained
