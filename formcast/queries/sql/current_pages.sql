-- The current copy of each page that has one.
WITH counted AS (
    SELECT url, page_id, fetched_at, length(html) AS html_chars,
        count(*) OVER (PARTITION BY url) AS copies,
        count(*) FILTER (html IS NULL) OVER (PARTITION BY url) AS failed
    FROM site_pages
)
SELECT url, page_id,
    CASE
        WHEN contains(url, '/comps/') THEN 'league'
        WHEN contains(url, '/squads/') THEN 'squad'
        WHEN contains(url, '/matchlogs/') THEN 'log'
        ELSE 'other'
    END AS kind,
    html_chars, copies, failed
FROM counted
WHERE html_chars IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
