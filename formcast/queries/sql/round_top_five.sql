-- The five best performances per position and matchday.
SELECT season, round, position_fantasy,
    (row_number() OVER (
        PARTITION BY season, round, position_fantasy
        ORDER BY round(fantasy_points, 9) DESC, player_id, ingest_seq
    ))::INTEGER AS rank,
    player_id, player, team, fantasy_points
FROM unique_scored_logs
WHERE competition = 'League' AND player_id IS NOT NULL AND season IS NOT NULL
    AND round IS NOT NULL AND position_fantasy IS NOT NULL
QUALIFY rank <= 5
