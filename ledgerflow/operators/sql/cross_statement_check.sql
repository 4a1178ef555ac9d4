-- Filing periods whose income statement and cash-flow statement report
-- different signed net income.
WITH tagged AS (
    SELECT *, upper(trim(short_name)) AS statement
    FROM (SELECT DISTINCT * FROM statement_facts) f
    WHERE date IS NOT NULL
), income AS (
    SELECT filing_number, max(cik) AS cik, date, duration_months,
           max(signed_value) FILTER (WHERE metric = 'net_income') AS net_income
    FROM tagged WHERE statement = 'INCOME STATEMENTS'
    GROUP BY filing_number, date, duration_months
), cash AS (
    SELECT filing_number, date, duration_months,
           max(signed_value) FILTER (WHERE metric = 'net_income') AS net_income
    FROM tagged WHERE statement = 'CASH FLOWS STATEMENTS'
    GROUP BY filing_number, date, duration_months
)
SELECT i.filing_number, i.cik, i.date, i.duration_months,
       i.net_income AS income_net_income, c.net_income AS cash_flow_net_income
FROM income i JOIN cash c
  ON i.filing_number = c.filing_number AND i.date = c.date
 AND i.duration_months IS NOT DISTINCT FROM c.duration_months
WHERE i.net_income <> c.net_income
