-- Balance-sheet columns whose total assets differ from total liabilities and
-- stockholders' equity.
WITH cols AS (
    SELECT table_name, col_pos, max(cik) AS cik, max(date) AS date,
           max(value) FILTER (WHERE metric = 'total_assets') AS total_assets,
           max(value) FILTER (WHERE metric = 'total_liabilities_and_stockholders_equity')
               AS total_liabilities_and_stockholders_equity
    FROM (SELECT DISTINCT * FROM statement_facts) f
    WHERE upper(trim(short_name)) = 'BALANCE SHEETS'
    GROUP BY table_name, col_pos
)
SELECT table_name, col_pos, cik, date, total_assets, total_liabilities_and_stockholders_equity,
       total_assets - total_liabilities_and_stockholders_equity AS difference
FROM cols
WHERE total_assets <> total_liabilities_and_stockholders_equity
