-- Every raw value cell (col_pos >= 1) read as cleaned text, an unsigned
-- amount, a signed amount (negative when the cell shows a parenthesis) and
-- the amount truncated toward zero. One row per cell.
WITH cells AS (
    SELECT DISTINCT table_name, row_pos, col_pos, raw_text
    FROM report_cells WHERE col_pos >= 1
), cleaned AS (
    SELECT *, nullif(regexp_replace(translate(raw_text, '$()%,', ''),
                                    '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$',
                                    '', 'g'), '') AS value_text
    FROM cells
), amounts AS (
    SELECT *, CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(value_text AS DECIMAL(28, 6)) END AS value
    FROM cleaned
)
SELECT table_name, row_pos, col_pos, value_text, value,
       CASE WHEN strpos(raw_text, '(') > 0 THEN -value ELSE value END AS signed_value,
       CAST(trunc(value) AS BIGINT) AS integer_value
FROM amounts
