-- The model input of each player who can be picked. A sum is null if any term is.
WITH prospects AS (
    SELECT player_id, player, state.team, position_fantasy, fixture_date, next_opponent, next_venue,
        fixture_is_home AS is_home,
        started_num_roll5, minutes_roll3, minutes_roll5, fantasy_points_roll3,
        fantasy_points_roll5, fantasy_points_roll10, strength.opponent_goals_for_roll5,
        strength.opponent_goals_against_roll5, strength.opponent_clean_sheet_roll5,
        gk_saves_roll5, gk_save_pct_roll5, goals_roll5, assists_roll5, shots_roll5, xg_roll5
    FROM latest_player_state state
    JOIN next_fixture USING (team)
    LEFT JOIN latest_team_strength strength USING (next_opponent)
)
SELECT *
FROM prospects
WHERE minutes_roll5 >= 30 AND is_home + started_num_roll5 + minutes_roll3 + minutes_roll5
    + fantasy_points_roll3 + fantasy_points_roll5 + fantasy_points_roll10
    + opponent_goals_for_roll5 + opponent_goals_against_roll5 + opponent_clean_sheet_roll5
    + CASE
        WHEN position_fantasy = 'GK' THEN gk_saves_roll5 + gk_save_pct_roll5
        WHEN position_fantasy = 'DF' THEN goals_roll5 + assists_roll5 + xg_roll5
        WHEN position_fantasy IN ('MF', 'FW') THEN goals_roll5 + assists_roll5 + shots_roll5 + xg_roll5
    END IS NOT NULL
