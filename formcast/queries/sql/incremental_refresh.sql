-- A streamed merge ends where a single one does.
SELECT * FROM upsert_logs
