-- Urls landed more than once, with whether any later content differs from the first.
WITH ordered AS (
    SELECT *, first_value(content) OVER (PARTITION BY url ORDER BY fetched_at) AS first_content,
              row_number() OVER (PARTITION BY url ORDER BY fetched_at) AS rn
    FROM landed_pages
)
SELECT url,
       max(kind) FILTER (WHERE rn = 1) AS kind,
       max(cik) FILTER (WHERE rn = 1) AS cik,
       count(*) AS n_fetches,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       bool_or(content <> first_content) AS changed
FROM ordered
GROUP BY url
HAVING count(*) >= 2
