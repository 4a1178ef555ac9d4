-- Filings per company, form and calendar year of the filing date.
SELECT cik,
       filing_type,
       CAST(year(filing_date) AS INTEGER) AS year,
       count(*) AS n_filings,
       min(filing_date) AS first_date,
       max(filing_date) AS last_date,
       count(summary_link_xml) AS n_with_reports
FROM filing_list
GROUP BY cik, filing_type, year(filing_date)
