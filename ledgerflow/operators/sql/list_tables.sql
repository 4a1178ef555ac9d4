-- Statement tables of the raw and normalized layers with their size and owner.
SELECT 'raw' AS layer, table_name, max(cik) AS cik, max(filing_number) AS filing_number,
       CAST(count(DISTINCT row_pos) AS INTEGER) AS n_rows,
       CAST(count(DISTINCT col_pos) AS INTEGER) AS n_cols,
       CAST(NULL AS VARCHAR) AS axis
FROM report_cells
GROUP BY table_name
UNION ALL
SELECT 'normalized', table_name, max(cik), max(filing_number),
       CAST(count(DISTINCT col_pos) AS INTEGER),
       CAST(count(DISTINCT metric) AS INTEGER),
       CASE WHEN count(date) = 0 THEN 'name' ELSE 'date' END
FROM statement_facts
GROUP BY table_name
