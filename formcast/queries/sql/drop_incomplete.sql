-- The typed rows with both ids, a date and both teams.
SELECT *
FROM typed_logs
WHERE player_id IS NOT NULL AND match_id IS NOT NULL AND date IS NOT NULL
    AND team IS NOT NULL AND opponent IS NOT NULL
