-- The id and slug in each player link.
SELECT DISTINCT
    player_url,
    nullif(regexp_extract(player_url, '/players/([a-z0-9]+)/([^/?#]+)', 1), '') AS player_id,
    nullif(regexp_extract(player_url, '/players/([a-z0-9]+)/([^/?#]+)', 2), '') AS player_slug
FROM match_logs
WHERE player_url IS NOT NULL
