-- The stored logs merged with the scraped rows, or unchanged if there are none.
SELECT * EXCLUDE (batch_id)
FROM log_versions
QUALIFY NOT EXISTS (SELECT 1 FROM log_batches) OR row_number() OVER (
    PARTITION BY player_id, match_id
    ORDER BY season DESC NULLS FIRST, date DESC NULLS FIRST, player DESC NULLS FIRST,
        batch_id DESC NULLS LAST, ingest_seq DESC
) = 1
