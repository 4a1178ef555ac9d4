-- Balance-sheet facts with one stable name for the drifting net property line.
SELECT DISTINCT table_name, col_pos, metric, cik, filing_number, filing_date, date,
       CASE WHEN starts_with(metric, 'property_and_equipment_net_of_accumulated_depreciation')
            THEN 'property_and_equipment_net_of_accumulated_depreciation' ELSE metric END AS canonical,
       value
FROM statement_facts
WHERE upper(trim(short_name)) = 'BALANCE SHEETS'
