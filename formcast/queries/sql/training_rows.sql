-- The feature rows that are complete for their position. A sum is null if any term is.
SELECT ingest_seq, copy_no, position_fantasy, player_id, fantasy_points,
    is_home, started_num_roll5, minutes_roll3, minutes_roll5, fantasy_points_roll3,
    fantasy_points_roll5, fantasy_points_roll10, opponent_goals_for_roll5,
    opponent_goals_against_roll5, opponent_clean_sheet_roll5,
    if(position_fantasy IN ('GK'), gk_saves_roll5, NULL) AS gk_saves_roll5,
    if(position_fantasy IN ('GK'), gk_save_pct_roll5, NULL) AS gk_save_pct_roll5,
    if(position_fantasy IN ('DF', 'MF', 'FW'), goals_roll5, NULL) AS goals_roll5,
    if(position_fantasy IN ('DF', 'MF', 'FW'), assists_roll5, NULL) AS assists_roll5,
    if(position_fantasy IN ('MF', 'FW'), shots_roll5, NULL) AS shots_roll5,
    if(position_fantasy IN ('DF', 'MF', 'FW'), xg_roll5, NULL) AS xg_roll5
FROM prepare_features
WHERE player_id IS NOT NULL AND is_home + started_num_roll5 + minutes_roll3 + minutes_roll5
    + fantasy_points_roll3 + fantasy_points_roll5 + fantasy_points_roll10
    + opponent_goals_for_roll5 + opponent_goals_against_roll5 + opponent_clean_sheet_roll5
    + CASE
        WHEN position_fantasy = 'GK' THEN gk_saves_roll5 + gk_save_pct_roll5
        WHEN position_fantasy = 'DF' THEN goals_roll5 + assists_roll5 + xg_roll5
        WHEN position_fantasy IN ('MF', 'FW') THEN goals_roll5 + assists_roll5 + shots_roll5 + xg_roll5
    END IS NOT NULL
