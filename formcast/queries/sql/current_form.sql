-- Each player's form with the latest match counted.
WITH aged AS (
    SELECT *,
        row_number() OVER (PARTITION BY player_id ORDER BY date DESC, match_id DESC NULLS FIRST) AS age
    FROM unique_scored_logs
    WHERE player_id IS NOT NULL AND date IS NOT NULL
)
SELECT player_id, count(*) AS matches, max(date) AS last_date,
    avg(fantasy_points) FILTER (age <= 3) AS points_last3,
    avg(fantasy_points) FILTER (age <= 5) AS points_last5,
    avg(fantasy_points) FILTER (age <= 10) AS points_last10,
    avg(coalesce(minutes, 0)) FILTER (age <= 5) AS minutes_last5
FROM aged
GROUP BY player_id
