-- Why each player is or is not a candidate.
SELECT player_id, team, position_fantasy, minutes_roll5,
    CASE
        WHEN state.player_id IS NULL THEN 'no_state'
        WHEN fixture.team IS NULL THEN 'no_fixture'
        WHEN minutes_roll5 IS NULL OR minutes_roll5 < 30 THEN 'low_minutes'
        WHEN position_fantasy IS NULL THEN 'no_position'
        WHEN strength.opponent_goals_for_roll5 IS NULL
            OR strength.opponent_goals_against_roll5 IS NULL
            OR strength.opponent_clean_sheet_roll5 IS NULL THEN 'no_opponent_form'
        ELSE 'candidate'
    END AS status
FROM (SELECT DISTINCT player_id FROM match_logs WHERE player_id IS NOT NULL)
LEFT JOIN latest_player_state state USING (player_id)
LEFT JOIN next_fixture fixture USING (team)
LEFT JOIN latest_team_strength strength USING (next_opponent)
