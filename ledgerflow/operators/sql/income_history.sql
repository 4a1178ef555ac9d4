-- Annual income history: per company and period end, the latest filing that
-- reports all seven income metrics for a 12-month (or undated-duration) column.
WITH facts AS (
    SELECT DISTINCT * FROM statement_facts
), income AS (
    SELECT * FROM facts
    WHERE upper(trim(short_name)) = 'INCOME STATEMENTS' AND date IS NOT NULL
      AND (duration_months = 12 OR duration_months IS NULL)
), per_filing AS (
    SELECT cik, filing_number, filing_date, date,
           max(value) FILTER (WHERE metric = 'revenue') AS revenue,
           max(value) FILTER (WHERE metric = 'net_income') AS net_income,
           max(value) FILTER (WHERE metric = 'income_before_income_taxes') AS income_before_income_taxes,
           max(value) FILTER (WHERE metric = 'operating_income') AS operating_income,
           max(value) FILTER (WHERE metric = 'gross_margin') AS gross_margin,
           max(value) FILTER (WHERE metric = 'research_and_development') AS research_and_development,
           max(value) FILTER (WHERE metric = 'sales_and_marketing') AS sales_and_marketing
    FROM income GROUP BY cik, filing_number, filing_date, date
), complete AS (
    SELECT *, row_number() OVER (PARTITION BY cik, date
                                 ORDER BY filing_date DESC, filing_number DESC) AS rn
    FROM per_filing
    WHERE revenue IS NOT NULL AND net_income IS NOT NULL AND income_before_income_taxes IS NOT NULL
      AND operating_income IS NOT NULL AND gross_margin IS NOT NULL
      AND research_and_development IS NOT NULL AND sales_and_marketing IS NOT NULL
)
SELECT cik, date,
       CAST(trunc(revenue) AS BIGINT) AS revenue,
       CAST(trunc(net_income) AS BIGINT) AS net_income,
       CAST(trunc(income_before_income_taxes) AS BIGINT) AS income_before_income_taxes,
       CAST(trunc(operating_income) AS BIGINT) AS operating_income,
       CAST(trunc(gross_margin) AS BIGINT) AS gross_margin,
       CAST(trunc(research_and_development) AS BIGINT) AS research_and_development,
       CAST(trunc(sales_and_marketing) AS BIGINT) AS sales_and_marketing,
       filing_number
FROM complete WHERE rn = 1
