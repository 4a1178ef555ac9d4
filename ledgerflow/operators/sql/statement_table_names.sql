-- Statement table name of every stored report link and its collision status.
WITH reports AS (
    SELECT l.filing_number, l.report_pos, l.short_name, f.filing_type, f.filing_date
    FROM individual_report_links l JOIN filing_list f ON f.filing_number = l.filing_number
), named AS (
    SELECT filing_number, report_pos, short_name,
        regexp_replace(regexp_replace(
            filing_type || strftime(filing_date, '%Y_%m_%d') || '_' || short_name || '_' || CAST(filing_number AS VARCHAR),
            '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS table_name
    FROM reports
)
SELECT filing_number, report_pos, table_name,
    CASE WHEN short_name IS NULL THEN 'no_name'
         WHEN row_number() OVER (PARTITION BY filing_number, table_name ORDER BY report_pos) > 1 THEN 'duplicate'
         ELSE 'kept' END AS status
FROM named
