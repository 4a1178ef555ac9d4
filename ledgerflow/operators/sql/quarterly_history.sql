-- Discrete quarter values per company, income metric and quarter end: the
-- reported three-month value, else a cumulative value (6, 9 or 12 months)
-- minus the value three months shorter ending three calendar months earlier,
-- taking the shortest such cumulative period. Values are restatement-resolved.
-- Per-share amounts and weighted-average share counts are not additive and
-- keep only reported quarters.
WITH rows AS (
    SELECT cik, upper(trim(short_name)) AS statement, date, duration_months, metric, signed_value AS value,
           filing_number, filing_date, row_pos
    FROM statement_facts WHERE date IS NOT NULL AND signed_value IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cik, statement, date, duration_months, metric
                                 ORDER BY filing_date DESC, filing_number DESC, row_pos) AS rn
    FROM rows
), income AS (
    SELECT cik, date, duration_months, metric, value FROM ranked
    WHERE rn = 1 AND statement = 'INCOME STATEMENTS'
), candidates AS (
    SELECT cik, metric, date, value AS quarter_value, 'reported' AS source, 0 AS priority
    FROM income WHERE duration_months = 3
    UNION ALL
    SELECT c.cik, c.metric, c.date, c.value - p.value, 'derived', c.duration_months
    FROM income c JOIN income p
      ON c.cik = p.cik AND c.metric = p.metric
     AND p.date = last_day(c.date - INTERVAL 3 MONTH)
     AND p.duration_months = c.duration_months - 3
    WHERE c.duration_months IN (6, 9, 12)
      AND c.metric NOT IN ('earnings_per_share', 'basic', 'diluted',
                           'weighted_average_shares_outstanding', 'basic.1', 'diluted.1')
), best AS (
    SELECT *, row_number() OVER (PARTITION BY cik, metric, date ORDER BY priority) AS pick
    FROM candidates
)
SELECT cik, metric, date, quarter_value, source FROM best WHERE pick = 1
