-- Each player's season by scoring event.
SELECT player_id, season, event, sum(units) AS units, sum(units * standard) AS points
FROM scoring_events
GROUP BY player_id, season, event
