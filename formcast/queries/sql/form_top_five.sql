-- The five regulars in best form per position.
SELECT position_fantasy,
    (row_number() OVER (
        PARTITION BY position_fantasy ORDER BY round(fantasy_points_roll5, 9) DESC, player_id
    ))::INTEGER AS rank,
    player_id, player, team, minutes_roll5, fantasy_points_roll5
FROM filter_eligible
WHERE position_fantasy IS NOT NULL
QUALIFY rank <= 5
