-- How much complete data each position has.
SELECT position_fantasy,
    count(kept.ingest_seq) AS n_rows,
    count(DISTINCT kept.player_id) AS n_players,
    count(features.ingest_seq) - n_rows AS dropped_rows,
    n_players >= 2 AS trainable
FROM (SELECT unnest(['GK', 'DF', 'MF', 'FW']) AS position_fantasy)
LEFT JOIN prepare_features features USING (position_fantasy)
LEFT JOIN training_rows kept USING (position_fantasy, ingest_seq, copy_no)
GROUP BY position_fantasy
