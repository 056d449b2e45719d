-- Each distinct stored or scraped row, identified by origin and ingest_seq.
SELECT DISTINCT if(batch_id IS NULL, 'stored', 'batch') AS origin, * FROM union_by_name
