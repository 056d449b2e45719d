-- The points that each team gave away per position.
SELECT season, opponent, position_fantasy,
    count(*) AS appearances,
    count(DISTINCT date) AS match_days,
    sum(fantasy_points) AS points,
    points / appearances AS points_per_appearance,
    coalesce(sum(fantasy_points) FILTER (venue = 'Home'), 0) AS home_points,
    coalesce(sum(fantasy_points) FILTER (venue = 'Away'), 0) AS away_points
FROM unique_scored_logs
WHERE competition = 'League' AND season IS NOT NULL AND opponent IS NOT NULL
    AND position_fantasy IS NOT NULL
GROUP BY season, opponent, position_fantasy
