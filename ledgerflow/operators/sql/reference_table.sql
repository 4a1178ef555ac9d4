-- Each raw statement table with its filing and the report link it came from:
-- the link whose derived table name equals the table's, else the first link
-- whose short name and filing number occur in the table name.
WITH names AS (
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
), tables AS (
    SELECT DISTINCT table_name, filing_number FROM report_cells
), candidates AS (
    SELECT t.table_name, l.report_pos, l.short_name, l.report_url,
           CASE WHEN n.table_name = t.table_name THEN 0 ELSE 1 END AS tier
    FROM tables t
    JOIN individual_report_links l ON l.filing_number = t.filing_number
    JOIN names n ON n.filing_number = l.filing_number AND n.report_pos = l.report_pos
    WHERE n.table_name = t.table_name
       OR contains(lower(t.table_name),
                   lower(replace(l.short_name, ' ', '_') || '_' || CAST(l.filing_number AS VARCHAR)))
), best AS (
    SELECT table_name, short_name, report_url FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY tier, report_pos) AS rn
        FROM candidates) WHERE rn = 1
)
SELECT t.table_name, b.short_name, f.company_name, t.filing_number, f.filing_date, f.cik,
       f.filing_type, b.report_url
FROM tables t
JOIN filing_list f ON f.filing_number = t.filing_number
LEFT JOIN best b ON b.table_name = t.table_name
