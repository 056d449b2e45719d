-- The distinct league results in the scraped rows.
SELECT DISTINCT date, team, opponent, venue, result, goals_for, goals_against, win, clean_sheet
FROM scored_versions
WHERE origin = 'batch' AND competition = 'League' AND date IS NOT NULL AND team IS NOT NULL
    AND opponent IS NOT NULL AND result IS NOT NULL
