-- Each team's last known league form.
SELECT team AS next_opponent,
    last(team_goals_for_roll5 ORDER BY date NULLS LAST, ingest_seq, copy_no)
        FILTER (team_goals_for_roll5 IS NOT NULL) AS opponent_goals_for_roll5,
    last(team_goals_against_roll5 ORDER BY date NULLS LAST, ingest_seq, copy_no)
        FILTER (team_goals_against_roll5 IS NOT NULL) AS opponent_goals_against_roll5,
    last(team_clean_sheet_roll5 ORDER BY date NULLS LAST, ingest_seq, copy_no)
        FILTER (team_clean_sheet_roll5 IS NOT NULL) AS opponent_clean_sheet_roll5
FROM prepare_features
WHERE competition = 'League' AND team IS NOT NULL
GROUP BY team
