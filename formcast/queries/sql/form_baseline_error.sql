-- The errors of plain form as a prediction.
WITH guesses AS (
    SELECT position_fantasy, fantasy_points,
        fantasy_points_roll3, fantasy_points_roll5, fantasy_points_roll10,
        avg(fantasy_points) OVER (PARTITION BY position_fantasy) AS position_mean
    FROM training_rows
),
cells AS (
    UNPIVOT guesses ON COLUMNS(* EXCLUDE (position_fantasy, fantasy_points))
    INTO NAME predictor VALUE guess
)
SELECT position_fantasy, predictor,
    count(*) AS n_rows,
    avg(abs(guess - fantasy_points)) AS mae,
    sqrt(avg(pow(guess - fantasy_points, 2))) AS rmse
FROM cells
GROUP BY position_fantasy, predictor
