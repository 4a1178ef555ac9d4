-- Stored filings whose manifest link is not the filing folder's manifest.
WITH checked AS (
    SELECT filing_number, cik, filing_type, summary_link_xml,
           regexp_replace(document_link_html, '[^/]*$', '') || 'FilingSummary.xml' AS expected
    FROM filing_list
    WHERE summary_link_xml IS NOT NULL
)
SELECT * FROM checked WHERE summary_link_xml <> expected
