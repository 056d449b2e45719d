-- The last row to arrive for each player and match.
SELECT * FROM match_logs QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY player_id, match_id)
