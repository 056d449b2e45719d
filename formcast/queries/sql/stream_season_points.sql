-- Season totals over the winning scraped rows.
SELECT player_id, season, count(*) AS matches, sum(fantasy_points) AS points,
    sum(coalesce(minutes, 0)) AS minutes
FROM scored_versions SEMI JOIN first_load_logs USING (ingest_seq)
WHERE origin = 'batch' AND competition = 'League'
GROUP BY player_id, season
