-- Balance rows (latest filing per company and balance date) unpivoted to four
-- working-capital items, each with its value at the previous balance date.
WITH facts AS (
    SELECT DISTINCT * FROM statement_facts
), bal AS (
    SELECT cik, filing_number, filing_date, date,
        max(value) FILTER (WHERE metric = 'total_current_assets') AS total_current_assets,
        max(value) FILTER (WHERE metric = 'total_current_liabilities') AS total_current_liabilities,
        max(value) FILTER (WHERE metric = 'total_cash_cash_equivalents_and_short_term_investments') AS total_cash_cash_equivalents_and_short_term_investments,
        max(value) FILTER (WHERE metric = 'current_portion_of_long_term_debt') AS current_portion_of_long_term_debt
    FROM facts WHERE upper(trim(short_name)) = 'BALANCE SHEETS' AND date IS NOT NULL
    GROUP BY cik, filing_number, filing_date, date
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, date ORDER BY filing_date DESC, filing_number DESC) AS rn
        FROM bal) WHERE rn = 1
), all_items AS (
    SELECT l.cik, l.date, m.metric,
        CASE m.metric WHEN 'total_current_assets' THEN l.total_current_assets
                      WHEN 'total_current_liabilities' THEN l.total_current_liabilities
                      WHEN 'total_cash_cash_equivalents_and_short_term_investments' THEN l.total_cash_cash_equivalents_and_short_term_investments
                      ELSE l.current_portion_of_long_term_debt END AS value
    FROM latest l CROSS JOIN (SELECT DISTINCT metric FROM (VALUES ('total_current_assets'), ('total_current_liabilities'),
        ('total_cash_cash_equivalents_and_short_term_investments'), ('current_portion_of_long_term_debt')) t(metric)) m
)
SELECT cik, date, metric, value,
       lag(date) OVER (PARTITION BY cik, metric ORDER BY date) AS previous_date,
       lag(value) OVER (PARTITION BY cik, metric ORDER BY date) AS previous_value
FROM all_items
