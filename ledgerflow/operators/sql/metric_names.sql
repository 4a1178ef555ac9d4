-- Metric name of every kept body row (rows repeating an earlier row of the
-- table are left out): the cleaned label turned into a lower-case slug of
-- letters, digits and '_', numbered '.1', '.2', ... from its second use in
-- the table on.
WITH repeated AS (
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
), labels AS (
    SELECT DISTINCT c.table_name, c.row_pos,
           nullif(regexp_replace(translate(c.raw_text, '$()%', ''),
                                 '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$',
                                 '', 'g'), '') AS label
    FROM report_cells c
    WHERE c.col_pos = 0
      AND NOT EXISTS (SELECT 1 FROM repeated r
                      WHERE r.table_name = c.table_name AND r.row_pos = c.row_pos)
), slugs AS (
    SELECT *, CASE WHEN label IS NULL THEN 'none'
                   WHEN s = '' THEN 'unnamed' ELSE s END AS slug
    FROM (SELECT *, lower(regexp_replace(regexp_replace(label, '[^\p{L}\p{N}_]+', '_', 'g'),
                                         '^_+|_+$', '', 'g')) AS s
          FROM labels)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, slug ORDER BY row_pos) AS nth
    FROM slugs
)
SELECT table_name, row_pos, label,
       CASE WHEN nth = 1 THEN slug ELSE slug || '.' || CAST(nth - 1 AS VARCHAR) END AS metric
FROM numbered
