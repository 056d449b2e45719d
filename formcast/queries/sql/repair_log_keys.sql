-- Missing ids restored from links.
WITH repaired AS (
    SELECT
        ingest_seq,
        coalesce(logs.player_id, players.player_id) AS player_id,
        coalesce(logs.match_id, matches.match_id) AS match_id
    FROM match_logs logs
    LEFT JOIN player_ids players USING (player_url)
    LEFT JOIN match_ids matches USING (match_url)
    WHERE logs.player_id IS NULL OR logs.match_id IS NULL
)
SELECT *, player_id IS NOT NULL AND match_id IS NOT NULL AS is_complete FROM repaired
