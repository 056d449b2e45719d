-- Start, ground and position as numbers.
SELECT ingest_seq, started_num, is_home, slot - 1 AS position_enc FROM scored_logs
