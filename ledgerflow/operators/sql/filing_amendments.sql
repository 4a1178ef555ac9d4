-- Amended annual reports with the latest original annual report of the same
-- company filed on or before the amendment.
WITH amendments AS (
    SELECT filing_number, cik, filing_date FROM filing_list WHERE filing_type = '10-K/A'
), originals AS (
    SELECT filing_number, cik, filing_date FROM filing_list WHERE filing_type = '10-K'
), candidates AS (
    SELECT a.filing_number, a.cik, a.filing_date,
           o.filing_number AS original_filing_number, o.filing_date AS original_date,
           row_number() OVER (PARTITION BY a.filing_number
                              ORDER BY o.filing_date DESC NULLS LAST, o.filing_number DESC NULLS LAST) AS rn
    FROM amendments a LEFT JOIN originals o ON o.cik = a.cik AND o.filing_date <= a.filing_date
)
SELECT filing_number, cik, filing_date, original_filing_number, original_date,
       CAST(filing_date - original_date AS INTEGER) AS days_after
FROM candidates WHERE rn = 1
