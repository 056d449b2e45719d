-- Each appearance with the opponent's form.
SELECT ingest_seq, date, opponent, match_no,
    opponent_goals_for_roll5, opponent_goals_against_roll5, opponent_clean_sheet_roll5
FROM typed_logs LEFT JOIN project_role USING (date, opponent)
