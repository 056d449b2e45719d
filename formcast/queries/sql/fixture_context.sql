-- Each appearance with the form of both teams.
SELECT
    ingest_seq,
    (row_number() OVER (PARTITION BY ingest_seq ORDER BY own.match_no, other.match_no))::INTEGER
        AS copy_no,
    own.date, team, opponent,
    team_goals_for_roll5, team_goals_against_roll5, team_clean_sheet_roll5,
    opponent_goals_for_roll5, opponent_goals_against_roll5, opponent_clean_sheet_roll5
FROM join_team_form own JOIN join_opponent_form other USING (ingest_seq)
