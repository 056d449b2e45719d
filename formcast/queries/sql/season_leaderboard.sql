-- All players ranked by league points in each season.
WITH totals AS (
    SELECT season, player_id, count(*) AS matches, sum(started_num)::BIGINT AS starts,
        sum(coalesce(minutes, 0)) AS minutes, sum(fantasy_points) AS points
    FROM unique_scored_logs
    WHERE competition = 'League' AND season IS NOT NULL AND player_id IS NOT NULL
    GROUP BY season, player_id
)
SELECT *,
    if(minutes > 0, 90 * points / minutes, NULL) AS points_per_90,
    rank() OVER (PARTITION BY season ORDER BY round(points, 6) DESC) AS season_rank
FROM totals
