-- The players who have lately played enough.
SELECT player_id, player, team, position_fantasy, minutes_roll5, fantasy_points_roll5
FROM latest_player_state
WHERE minutes_roll5 >= 30
