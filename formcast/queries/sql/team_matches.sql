-- The distinct accounts of league matches.
SELECT DISTINCT date, team, opponent, venue, result
FROM typed_logs
WHERE competition = 'League' AND date IS NOT NULL AND team IS NOT NULL AND opponent IS NOT NULL
    AND result IS NOT NULL
