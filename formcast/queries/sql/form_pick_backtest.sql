-- Five picks by form against the best five, per matchday and position.
WITH entrants AS (
    SELECT season, round, position_fantasy, player_id, fantasy_points,
        round(fantasy_points_roll5, 9) AS form
    FROM prepare_features
    WHERE competition = 'League' AND minutes_roll5 >= 30 AND player_id IS NOT NULL
        AND season IS NOT NULL AND round IS NOT NULL AND position_fantasy IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id, season, round ORDER BY date NULLS LAST, ingest_seq, copy_no
    ) = 1
)
SELECT season, round, position_fantasy,
    count(*) AS eligible,
    array_to_string(list(player_id ORDER BY form DESC, player_id)[:5], ',') AS picked_ids,
    list_sum(list(fantasy_points ORDER BY form DESC, player_id)[:5]) AS picked_points,
    list_sum(list(fantasy_points ORDER BY fantasy_points DESC)[:5]) AS best_points,
    sum(fantasy_points) AS total_points
FROM entrants
GROUP BY season, round, position_fantasy
