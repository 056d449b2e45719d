-- What each result says.
SELECT ingest_seq, result, goals_for, goals_against, win, clean_sheet FROM scored_logs
