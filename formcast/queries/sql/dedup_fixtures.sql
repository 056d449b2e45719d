-- The last row to arrive for each fixture.
SELECT *
FROM fixtures
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY team, date, opponent, venue)
