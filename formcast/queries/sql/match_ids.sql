-- The id in each match link.
SELECT DISTINCT
    match_url,
    nullif(regexp_extract(match_url, '/matches/([a-z0-9]+)/', 1), '') AS match_id
FROM match_logs
WHERE match_url IS NOT NULL
