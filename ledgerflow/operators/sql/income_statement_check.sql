-- Income-statement columns whose gross margin, pretax income or net income
-- does not equal the sum of its parts (signed values).
WITH cols AS (
    SELECT table_name, col_pos, max(cik) AS cik, max(date) AS date,
           max(signed_value) FILTER (WHERE metric = 'revenue') AS revenue,
           max(signed_value) FILTER (WHERE metric = 'cost_of_revenue') AS cost_of_revenue,
           max(signed_value) FILTER (WHERE metric = 'gross_margin') AS gross_margin,
           max(signed_value) FILTER (WHERE metric = 'operating_income') AS operating_income,
           max(signed_value) FILTER (WHERE metric = 'other_income_expense_net') AS other_income_expense_net,
           max(signed_value) FILTER (WHERE metric = 'income_before_income_taxes') AS income_before_income_taxes,
           max(signed_value) FILTER (WHERE metric = 'provision_for_income_taxes') AS provision_for_income_taxes,
           max(signed_value) FILTER (WHERE metric = 'net_income') AS net_income
    FROM (SELECT DISTINCT * FROM statement_facts) f
    WHERE upper(trim(short_name)) = 'INCOME STATEMENTS'
    GROUP BY table_name, col_pos
), rules AS (
    SELECT table_name, col_pos, 'gross_margin' AS rule, cik, date,
           revenue - cost_of_revenue AS expected, gross_margin AS actual
    FROM cols
    UNION ALL
    SELECT table_name, col_pos, 'pretax', cik, date,
           operating_income + other_income_expense_net, income_before_income_taxes
    FROM cols
    UNION ALL
    SELECT table_name, col_pos, 'net', cik, date,
           income_before_income_taxes - provision_for_income_taxes, net_income
    FROM cols
)
SELECT table_name, col_pos, rule, cik, date,
       CAST(expected AS DECIMAL(28, 6)) AS expected, actual
FROM rules
WHERE expected IS NOT NULL AND actual IS NOT NULL AND expected <> actual
