-- Each player's share of the team's points in a season.
WITH totals AS (
    SELECT season, team, player_id, sum(fantasy_points) AS points
    FROM unique_scored_logs
    WHERE competition = 'League' AND season IS NOT NULL AND team IS NOT NULL AND player_id IS NOT NULL
    GROUP BY season, team, player_id
)
SELECT *,
    sum(points) OVER (PARTITION BY season, team) AS team_points,
    if(team_points > 0, points / team_points, NULL) AS share,
    rank() OVER (PARTITION BY season, team ORDER BY round(points, 6) DESC) AS team_rank
FROM totals
