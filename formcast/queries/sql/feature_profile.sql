-- Each model input by position and season.
WITH seasons AS (
    SELECT training_rows.* EXCLUDE (ingest_seq, copy_no, player_id), season
    FROM training_rows JOIN match_logs USING (ingest_seq)
    WHERE season IS NOT NULL
),
cells AS (
    UNPIVOT seasons ON COLUMNS(* EXCLUDE (position_fantasy, season, fantasy_points))
    INTO NAME feature VALUE x
)
SELECT position_fantasy, season, feature,
    count(*) AS n_rows,
    avg(x) AS mean_value,
    if(max(x) - min(x) > 1e-9, stddev_pop(x), 0) AS std_value,
    min(x) AS min_value,
    max(x) AS max_value,
    CASE WHEN max(x) - min(x) > 1e-9 AND max(fantasy_points) - min(fantasy_points) > 1e-9
        THEN corr(x, fantasy_points)
    END AS label_corr
FROM cells
GROUP BY position_fantasy, season, feature
