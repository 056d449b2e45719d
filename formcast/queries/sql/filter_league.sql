-- The stored rows of the league.
SELECT * FROM match_logs WHERE competition = 'League'
