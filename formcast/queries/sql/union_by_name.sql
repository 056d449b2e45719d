-- Stored and scraped log rows together; stored ones have no batch.
SELECT ingest_seq, NULL::BIGINT AS batch_id, * EXCLUDE (ingest_seq) FROM match_logs
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at) FROM log_batches
