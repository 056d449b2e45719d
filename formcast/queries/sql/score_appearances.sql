-- The fantasy position and points of each stored row.
SELECT ingest_seq, position_fantasy, fantasy_points FROM scored_logs
