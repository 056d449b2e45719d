-- Each appearance with its own team's form.
SELECT ingest_seq, date, team, match_no,
    team_goals_for_roll5, team_goals_against_roll5, team_clean_sheet_roll5
FROM typed_logs LEFT JOIN team_form USING (date, team)
