-- Value type of every metric of every raw table: 'text' when some non-NULL
-- cleaned cell of the metric is not a number, else 'real' when some cleaned
-- cell has a '.', else 'integer'.
WITH names AS (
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
), amounts AS (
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
), joined AS (
    SELECT n.table_name, n.metric, a.value_text, a.value
    FROM names n JOIN amounts a ON a.table_name = n.table_name AND a.row_pos = n.row_pos
)
SELECT table_name, metric,
       CASE WHEN coalesce(bool_or(value_text IS NOT NULL AND value IS NULL), false) THEN 'text'
            WHEN coalesce(bool_or(value_text IS NOT NULL AND contains(value_text, '.')), false)
                THEN 'real'
            ELSE 'integer' END AS value_type
FROM joined
GROUP BY table_name, metric
