-- Whether each stored row belongs to the current season.
SELECT ingest_seq, season, season IS NOT DISTINCT FROM '2025-2026' AS in_scope FROM match_logs
