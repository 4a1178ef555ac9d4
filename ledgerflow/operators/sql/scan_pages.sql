-- Landed documents, one row per url from its earliest fetch.
SELECT url, kind, cik, content, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at) AS rn FROM landed_pages)
WHERE rn = 1
