-- Each player's unbroken runs of matches for one team.
WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY player_id ORDER BY date, ingest_seq) AS place,
        place - row_number() OVER (PARTITION BY player_id, team ORDER BY date, ingest_seq) AS island
    FROM unique_scored_logs
    WHERE player_id IS NOT NULL AND date IS NOT NULL AND team IS NOT NULL
)
SELECT player_id,
    (row_number() OVER (PARTITION BY player_id ORDER BY min(place)))::INTEGER AS spell_no,
    team, min(date) AS first_date, max(date) AS last_date, count(*) AS matches,
    sum(fantasy_points) AS points,
    spell_no = count(*) OVER (PARTITION BY player_id) AS is_current
FROM islands
GROUP BY player_id, team, island
