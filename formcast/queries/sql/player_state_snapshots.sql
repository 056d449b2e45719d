-- Each player's state at the start of every month.
WITH months AS (
    SELECT unnest(generate_series(DATE '2023-09-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS as_of
)
SELECT as_of, player_id, max(date) AS last_date,
    last(team ORDER BY date NULLS LAST, ingest_seq, copy_no)
        FILTER (team IS NOT NULL) AS team,
    last(position_fantasy ORDER BY date NULLS LAST, ingest_seq, copy_no)
        FILTER (position_fantasy IS NOT NULL) AS position_fantasy,
    last(minutes_roll5 ORDER BY date NULLS LAST, ingest_seq, copy_no)
        FILTER (minutes_roll5 IS NOT NULL) AS minutes_roll5,
    last(fantasy_points_roll5 ORDER BY date NULLS LAST, ingest_seq, copy_no)
        FILTER (fantasy_points_roll5 IS NOT NULL) AS fantasy_points_roll5
FROM prepare_features JOIN months ON date < as_of
WHERE player_id IS NOT NULL AND team IS NOT NULL
GROUP BY as_of, player_id
