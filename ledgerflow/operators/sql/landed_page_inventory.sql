-- Volume and freshness of the landed documents per kind.
WITH per_url AS (
    SELECT kind, url, count(*) AS n FROM landed_pages GROUP BY kind, url
)
SELECT p.kind,
       count(*) AS n_fetches,
       count(DISTINCT p.url) AS n_urls,
       count(DISTINCT p.cik) AS n_companies,
       (SELECT count(*) FROM per_url u WHERE u.kind = p.kind AND u.n >= 2) AS n_refetched,
       CAST(sum(length(p.content)) AS BIGINT) AS total_chars,
       CAST(max(length(p.content)) AS BIGINT) AS max_chars,
       min(p.fetched_at) AS first_fetched_at,
       max(p.fetched_at) AS last_fetched_at
FROM landed_pages p
GROUP BY p.kind
