-- Every stored report link with its filing's company, form and date.
SELECT f.filing_number, f.cik, f.filing_type, f.filing_date, l.report_pos, l.short_name, l.report_url
FROM individual_report_links l JOIN filing_list f ON l.filing_number = f.filing_number
