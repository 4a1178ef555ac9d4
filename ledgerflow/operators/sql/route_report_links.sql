-- Extraction route of every stored report link: only .htm pages are extracted.
SELECT filing_number, report_pos, report_url,
       coalesce(contains(lower(report_url), '.htm'), false) AS is_html_like,
       CASE WHEN ends_with(lower(report_url), '.htm') THEN 'extract' ELSE 'skip' END AS route
FROM individual_report_links
