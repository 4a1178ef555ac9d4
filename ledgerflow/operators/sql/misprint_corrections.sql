-- Amounts of failing income or balance columns that, replaced by what another
-- filing gives for the same line and period, make all checks of the column pass.
WITH rows AS (
    SELECT DISTINCT table_name, col_pos, metric, cik, filing_number, upper(trim(short_name)) AS statement,
           date, duration_months, signed_value AS amount
    FROM statement_facts
    WHERE date IS NOT NULL AND signed_value IS NOT NULL
), parts(statement, rule, metric, sign) AS (
    VALUES ('INCOME STATEMENTS', 'gross', 'gross_margin', -1), ('INCOME STATEMENTS', 'gross', 'revenue', 1),
           ('INCOME STATEMENTS', 'gross', 'cost_of_revenue', -1),
           ('INCOME STATEMENTS', 'pretax', 'income_before_income_taxes', -1),
           ('INCOME STATEMENTS', 'pretax', 'operating_income', 1),
           ('INCOME STATEMENTS', 'pretax', 'other_income_expense_net', 1),
           ('INCOME STATEMENTS', 'net', 'net_income', -1),
           ('INCOME STATEMENTS', 'net', 'income_before_income_taxes', 1),
           ('INCOME STATEMENTS', 'net', 'provision_for_income_taxes', -1),
           ('BALANCE SHEETS', 'assets', 'total_assets', -1),
           ('BALANCE SHEETS', 'assets', 'total_liabilities_and_stockholders_equity', 1)
), sizes AS (
    SELECT statement, rule, count(*) AS n FROM parts GROUP BY ALL
), sums AS (
    -- what is left of each rule whose amounts are all there; 0 if it holds
    SELECT r.table_name, r.col_pos, p.statement, p.rule, sum(p.sign * r.amount) AS off
    FROM rows r JOIN parts p USING (statement, metric) JOIN sizes s USING (statement, rule)
    GROUP BY ALL
    HAVING count(*) = any_value(s.n)
), tried AS (
    SELECT r.*, o.amount AS corrected, o.filing_number AS other
    FROM rows r JOIN rows o
      ON r.cik = o.cik AND r.statement = o.statement AND r.metric = o.metric AND r.date = o.date
     AND r.duration_months IS NOT DISTINCT FROM o.duration_months AND r.filing_number <> o.filing_number
    WHERE (r.table_name, r.col_pos) IN (SELECT (table_name, col_pos) FROM sums WHERE off <> 0)
      AND (r.statement, r.metric) IN (SELECT (statement, metric) FROM parts)
)
SELECT t.table_name, t.col_pos, t.metric, t.corrected, t.amount AS printed, t.cik, t.date,
       count(DISTINCT t.other) AS n_filings
FROM tried t
WHERE NOT EXISTS (
    SELECT 1 FROM sums s LEFT JOIN parts p ON p.statement = s.statement AND p.rule = s.rule AND p.metric = t.metric
    WHERE s.table_name = t.table_name AND s.col_pos = t.col_pos
      AND s.off + coalesce(p.sign, 0) * (t.corrected - t.amount) <> 0)
GROUP BY ALL
