-- Each team's remaining fixtures with the opponents' form.
SELECT team,
    (row_number() OVER (PARTITION BY team ORDER BY date, ingest_seq))::INTEGER AS fixture_no,
    date AS fixture_date,
    opponent,
    (CASE venue WHEN 'Home' THEN 1 WHEN 'Away' THEN 0 ELSE 0.5 END)::DOUBLE AS is_home,
    opponent_goals_for_roll5, opponent_goals_against_roll5, opponent_clean_sheet_roll5
FROM filter_from_date
SEMI JOIN dedup_fixtures USING (ingest_seq)
LEFT JOIN latest_team_strength ON next_opponent = opponent
