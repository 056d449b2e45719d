-- The progress of each scraping run by the hour.
SELECT sent.batch_id, fetched_at::DATE AS fetch_date, hour(fetched_at)::INTEGER AS fetch_hour,
    count(*) AS deliveries,
    count(DISTINCT ingest_seq) AS n_rows,
    count(DISTINCT sent.player_id) AS players,
    count(DISTINCT ingest_seq) FILTER (typed.date IS NULL) AS bad_dates,
    count(DISTINCT ingest_seq) FILTER (sent.match_id IS NULL) AS no_match_id
FROM log_batches sent JOIN typed_versions typed USING (ingest_seq)
WHERE origin = 'batch'
GROUP BY ALL
