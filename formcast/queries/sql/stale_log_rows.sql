-- Stored rows of the current season that the player's latest batch lacks.
WITH listing AS (
    SELECT player_id, match_id, batch_id
    FROM log_batches
    WHERE season = '2025-2026'
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY player_id)
)
SELECT ingest_seq, player_id, match_id, date, team, batch_id
FROM match_logs logs
JOIN (SELECT DISTINCT player_id, batch_id FROM listing) USING (player_id)
WHERE season = '2025-2026' AND NOT EXISTS (
    SELECT 1 FROM listing
    WHERE listing.player_id = logs.player_id AND listing.match_id IS NOT DISTINCT FROM logs.match_id
)
