-- Annual capital expenditure as a negative amount.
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
)
SELECT cik, date, CAST(-additions_to_property_and_equipment AS DECIMAL(28, 6)) AS capital_expenditure
FROM flows
