-- The form of each active player's next opponent.
SELECT player_id, team, next_opponent,
    opponent_goals_for_roll5, opponent_goals_against_roll5, opponent_clean_sheet_roll5
FROM join_next_fixture LEFT JOIN latest_team_strength USING (next_opponent)
