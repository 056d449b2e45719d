-- Each player's season under every rule set.
WITH standard AS (
    SELECT player_id, season, sum(units * standard) AS standard_points,
        unnest((SELECT list(DISTINCT rule_set) FROM scoring_rules)) AS rule_set
    FROM scoring_events
    GROUP BY player_id, season
),
alternative AS (
    SELECT rule_set, player_id, season, sum(units * weight) AS points
    FROM scoring_events JOIN scoring_rules USING (position_fantasy, event)
    WHERE isfinite(weight)
    GROUP BY rule_set, player_id, season
)
SELECT rule_set, player_id, season, coalesce(points, 0) AS points, standard_points
FROM standard LEFT JOIN alternative USING (rule_set, player_id, season)
