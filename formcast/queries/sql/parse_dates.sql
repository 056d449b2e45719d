-- Each date as text and as a date.
SELECT ingest_seq, raw.date AS date_text, typed.date
FROM match_logs raw JOIN typed_logs typed USING (ingest_seq)
