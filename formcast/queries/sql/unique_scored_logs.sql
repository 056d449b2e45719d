-- The last stored row of each player and match, typed and scored.
SELECT * FROM scored_logs SEMI JOIN dedup_logs USING (ingest_seq)
