-- The fantasy position of each row.
SELECT ingest_seq, position, position_fantasy FROM scored_logs
