-- The stored logs in export order.
SELECT *
FROM match_logs
ORDER BY season NULLS LAST, date NULLS LAST, player NULLS LAST, match_id NULLS LAST, ingest_seq
