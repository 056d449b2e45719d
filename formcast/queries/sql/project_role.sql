-- Team form under the names that it has for an opponent.
SELECT team AS opponent, match_no, date,
    team_goals_for_roll5 AS opponent_goals_for_roll5,
    team_goals_against_roll5 AS opponent_goals_against_roll5,
    team_clean_sheet_roll5 AS opponent_clean_sheet_roll5
FROM team_form
