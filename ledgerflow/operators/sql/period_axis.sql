-- Period axis per raw table: 'name' when some value column has a date-like
-- header text that is not a real date, else 'date'; with the number of value
-- columns (0 for a table without any).
WITH periods AS (
WITH columns AS (
    SELECT table_name, col_pos, array_to_string(any_value(header), ' ') AS period_label
    FROM report_cells WHERE col_pos >= 1
    GROUP BY table_name, col_pos
), found AS (
    SELECT *, regexp_extract_all(
        period_label,
        '(?i)\b(January|February|March|April|May|June|July|August|September|October|November|December|Sept|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\.?\s*(\d{1,2}),\s*(\d{4})',
        0) AS matches
    FROM columns
), last_match AS (
    SELECT *, CASE WHEN len(matches) > 0 THEN matches[-1] END AS m FROM found
), parts AS (
    SELECT *,
           lower(left(regexp_extract(m, '(?i)^([a-z]+)', 1), 3)) AS mon,
           regexp_extract(m, '(\d{1,2}),', 1) AS dd,
           regexp_extract(m, '(\d{4})$', 1) AS yyyy
    FROM last_match
)
SELECT table_name, col_pos, period_label,
       CAST(try_strptime(yyyy || '-' || CASE mon
            WHEN 'jan' THEN '01' WHEN 'feb' THEN '02' WHEN 'mar' THEN '03' WHEN 'apr' THEN '04'
            WHEN 'may' THEN '05' WHEN 'jun' THEN '06' WHEN 'jul' THEN '07' WHEN 'aug' THEN '08'
            WHEN 'sep' THEN '09' WHEN 'oct' THEN '10' WHEN 'nov' THEN '11' WHEN 'dec' THEN '12'
            END || '-' || dd, '%Y-%m-%d') AS DATE) AS date,
       TRY_CAST(nullif(regexp_extract(period_label, '(?i)(\d+)\s+Months\s+Ended', 1), '') AS INTEGER)
           AS duration_months,
       coalesce(len(matches) > 0, false) AS matched
FROM parts
), per_table AS (
    SELECT table_name, bool_or(matched AND date IS NULL) AS bad,
           CAST(count(*) AS INTEGER) AS n_periods
    FROM periods GROUP BY table_name
)
SELECT t.table_name,
       CASE WHEN coalesce(p.bad, false) THEN 'name' ELSE 'date' END AS axis,
       CAST(coalesce(p.n_periods, 0) AS INTEGER) AS n_periods
FROM (SELECT DISTINCT table_name FROM report_cells) t
LEFT JOIN per_table p ON p.table_name = t.table_name
