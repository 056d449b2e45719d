-- Each team's league matches with its means over the five before.
SELECT team, (row_number() OVER played)::INTEGER AS match_no, date, opponent, venue, result,
    goals_for, goals_against, clean_sheet,
    avg(goals_for) OVER previous AS team_goals_for_roll5,
    avg(goals_against) OVER previous AS team_goals_against_roll5,
    avg(clean_sheet) OVER previous AS team_clean_sheet_roll5
FROM team_matches
JOIN (SELECT DISTINCT result, goals_for, goals_against, clean_sheet FROM scored_logs) USING (result)
WINDOW
    played AS (PARTITION BY team ORDER BY date, opponent, venue NULLS LAST, result),
    previous AS (played ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
