-- The winning scraped row of each player and match.
SELECT * EXCLUDE (fetched_at)
FROM log_batches
QUALIFY row_number() OVER (
    PARTITION BY player_id, match_id
    ORDER BY season DESC NULLS FIRST, date DESC NULLS FIRST, player DESC NULLS FIRST,
        batch_id DESC NULLS LAST, ingest_seq DESC
) = 1
