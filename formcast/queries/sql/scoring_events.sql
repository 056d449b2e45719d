-- A row per league appearance and event, with its units and standard weight.
SELECT player_id, season, position_fantasy, unnest([
    {event: 'goal', units: coalesce(goals, 0), standard: [8, 6, 5, 4][slot]},
    {event: 'assist', units: coalesce(assists, 0), standard: [6, 4, 3, 3][slot]},
    {event: 'yellow_card', units: coalesce(yellow_cards, 0), standard: -1},
    {event: 'red_card', units: coalesce(red_cards, 0), standard: -3},
    {event: 'start', units: started_num, standard: 1},
    {event: 'clean_sheet', units: clean_sheet, standard: [3, 3, 1, 0][slot]},
    {event: 'win', units: win, standard: 1},
    {event: 'saves', units: saves, standard: [1, 0, 0, 0][slot]},
    {event: 'conceded', units: conceded, standard: [-1, -1, 0, 0][slot]}
], recursive := true)
FROM unique_scored_logs
WHERE competition = 'League' AND player_id IS NOT NULL AND season IS NOT NULL
    AND position_fantasy IS NOT NULL
