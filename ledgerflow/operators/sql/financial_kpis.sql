-- Annual measures per company and fiscal year. Flow rows: per company and
-- date, the latest filing whose income and cash-flow statements share a
-- 12-month period with revenue, operating income and depreciation present.
-- Balance rows: per company and balance date, the latest filing, with the
-- previous balance date's measures. Flows are left-joined to balances.
WITH facts AS (
    SELECT DISTINCT * FROM statement_facts
), tagged AS (
    SELECT *, upper(trim(short_name)) AS statement FROM facts
), income AS (
    SELECT filing_number, cik, filing_date, date, duration_months,
        max(value) FILTER (WHERE metric = 'revenue') AS revenue,
        max(value) FILTER (WHERE metric = 'operating_income') AS operating_income,
        max(value) FILTER (WHERE metric = 'income_before_income_taxes') AS income_before_income_taxes,
        max(value) FILTER (WHERE metric = 'provision_for_income_taxes') AS provision_for_income_taxes
    FROM tagged WHERE statement = 'INCOME STATEMENTS' AND date IS NOT NULL
    GROUP BY filing_number, cik, filing_date, date, duration_months
), cash AS (
    SELECT filing_number, date, duration_months,
        max(value) FILTER (WHERE metric = 'depreciation_amortization_and_other') AS depreciation_amortization_and_other,
        max(value) FILTER (WHERE metric = 'additions_to_property_and_equipment') AS additions_to_property_and_equipment
    FROM tagged WHERE statement = 'CASH FLOWS STATEMENTS' AND date IS NOT NULL
    GROUP BY filing_number, date, duration_months
), periods AS (
    SELECT i.*, c.depreciation_amortization_and_other, c.additions_to_property_and_equipment
    FROM income i JOIN cash c
      ON i.filing_number = c.filing_number AND i.date = c.date
     AND i.duration_months IS NOT DISTINCT FROM c.duration_months
), flows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, date ORDER BY filing_date DESC, filing_number DESC) AS rn
        FROM periods
        WHERE duration_months = 12 AND revenue IS NOT NULL AND operating_income IS NOT NULL
          AND depreciation_amortization_and_other IS NOT NULL) WHERE rn = 1
), bal AS (
    SELECT cik, filing_number, filing_date, date,
        max(value) FILTER (WHERE metric = 'total_current_assets') AS tca,
        max(value) FILTER (WHERE metric = 'total_current_liabilities') AS tcl,
        max(value) FILTER (WHERE metric = 'total_cash_cash_equivalents_and_short_term_investments') AS cash,
        max(value) FILTER (WHERE metric = 'current_portion_of_long_term_debt') AS debt,
        max(value) FILTER (WHERE starts_with(metric, 'property_and_equipment_net_of_accumulated_depreciation')) AS ppe
    FROM tagged WHERE statement = 'BALANCE SHEETS' AND date IS NOT NULL
    GROUP BY cik, filing_number, filing_date, date
), balances AS (
    SELECT cik, date, ppe, tca - tcl AS wc, (tca - cash) - (tcl - debt) AS ncwc
    FROM (SELECT *, row_number() OVER (PARTITION BY cik, date ORDER BY filing_date DESC, filing_number DESC) AS rn
          FROM bal) WHERE rn = 1
), balances_prev AS (
    SELECT *, lag(wc) OVER (PARTITION BY cik ORDER BY date) AS prev_wc,
              lag(ncwc) OVER (PARTITION BY cik ORDER BY date) AS prev_ncwc
    FROM balances
)
SELECT f.cik, f.date, f.operating_income, f.revenue,
    b.ppe AS property_and_equipment_net,
    f.depreciation_amortization_and_other,
    CASE WHEN CAST(f.income_before_income_taxes AS DOUBLE) <> 0 THEN
        sign(10000 * CAST(f.provision_for_income_taxes AS DOUBLE) / CAST(f.income_before_income_taxes AS DOUBLE))
        * floor(abs(10000 * CAST(f.provision_for_income_taxes AS DOUBLE) / CAST(f.income_before_income_taxes AS DOUBLE)) + 0.5) / 100
    END AS annual_effective_tax_rate,
    CAST(f.operating_income + f.depreciation_amortization_and_other AS DECIMAL(28, 6)) AS ebitda,
    CASE WHEN CAST(f.revenue AS DOUBLE) <> 0 THEN
        sign(100 * (CAST(f.operating_income AS DOUBLE) + CAST(f.depreciation_amortization_and_other AS DOUBLE)) / CAST(f.revenue AS DOUBLE))
        * floor(abs(100 * (CAST(f.operating_income AS DOUBLE) + CAST(f.depreciation_amortization_and_other AS DOUBLE)) / CAST(f.revenue AS DOUBLE)) + 0.5)
    END AS ebitda_margin,
    CAST(-f.additions_to_property_and_equipment AS DECIMAL(28, 6)) AS capital_expenditure,
    CAST(b.wc AS DECIMAL(28, 6)) AS working_capital,
    CAST(b.wc - b.prev_wc AS DECIMAL(28, 6)) AS change_in_working_capital,
    CAST(b.ncwc AS DECIMAL(28, 6)) AS non_cash_working_capital,
    CAST(b.ncwc - b.prev_ncwc AS DECIMAL(28, 6)) AS change_in_non_cash_working_capital
FROM flows f LEFT JOIN balances_prev b ON f.cik = b.cik AND f.date = b.date
ORDER BY f.cik, b.date DESC NULLS LAST, f.date DESC
