-- Raw statement rows equal, cell by cell (label included, after removing
-- '$ ( ) %' and trimming; empty counts as NULL), to a lower row of the same
-- table, with the lowest such row.
WITH cells AS (
    SELECT DISTINCT table_name, row_pos, col_pos,
           nullif(regexp_replace(translate(raw_text, '$()%', ''),
                                 '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$',
                                 '', 'g'), '') AS cell
    FROM report_cells
), signatures AS (
    SELECT table_name, row_pos,
           list(struct_pack(c := col_pos, v := coalesce('=' || cell, '~null'))
                ORDER BY col_pos, cell) AS sig
    FROM cells GROUP BY table_name, row_pos
), firsts AS (
    SELECT table_name, row_pos,
           min(row_pos) OVER (PARTITION BY table_name, sig) AS duplicate_of
    FROM signatures
)
SELECT table_name, row_pos, duplicate_of FROM firsts WHERE row_pos > duplicate_of
