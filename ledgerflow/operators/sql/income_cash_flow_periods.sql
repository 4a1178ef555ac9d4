-- Each filing's income-statement periods joined to the same filing's
-- cash-flow periods on date and duration.
WITH facts AS (
    SELECT DISTINCT * FROM statement_facts
), tagged AS (
    SELECT *, upper(trim(short_name)) AS statement FROM facts WHERE date IS NOT NULL
), income AS (
    SELECT filing_number, max(cik) AS cik, max(filing_date) AS filing_date, date, duration_months,
        max(value) FILTER (WHERE metric = 'revenue') AS revenue,
        max(value) FILTER (WHERE metric = 'operating_income') AS operating_income,
        max(value) FILTER (WHERE metric = 'net_income') AS net_income,
        max(value) FILTER (WHERE metric = 'income_before_income_taxes') AS income_before_income_taxes,
        max(value) FILTER (WHERE metric = 'provision_for_income_taxes') AS provision_for_income_taxes
    FROM tagged WHERE statement = 'INCOME STATEMENTS'
    GROUP BY filing_number, date, duration_months
), cash AS (
    SELECT filing_number, date, duration_months,
        max(value) FILTER (WHERE metric = 'depreciation_amortization_and_other') AS depreciation_amortization_and_other,
        max(value) FILTER (WHERE metric = 'additions_to_property_and_equipment') AS additions_to_property_and_equipment
    FROM tagged WHERE statement = 'CASH FLOWS STATEMENTS'
    GROUP BY filing_number, date, duration_months
)
SELECT i.filing_number, i.cik, i.filing_date, i.date, i.duration_months,
       i.revenue, i.operating_income, i.net_income, i.income_before_income_taxes,
       i.provision_for_income_taxes, c.depreciation_amortization_and_other,
       c.additions_to_property_and_equipment
FROM income i JOIN cash c
  ON i.filing_number = c.filing_number AND i.date = c.date
 AND i.duration_months IS NOT DISTINCT FROM c.duration_months
