-- Stored and scraped rows with their score, position, codes and points.
WITH facts AS (
    SELECT *,
        CASE
            WHEN position = 'GK' THEN 'GK'
            WHEN position IN ('CB', 'LB', 'RB') THEN 'DF'
            WHEN position IN ('DM', 'CM', 'AM', 'RM', 'LM') THEN 'MF'
            WHEN position IN ('LW', 'RW', 'FW') THEN 'FW'
        END AS position_fantasy,
        list_position(['GK', 'DF', 'MF', 'FW'], position_fantasy) AS slot,
        try_cast(regexp_extract(result, '([0-9]+)[–-]([0-9]+)', 1) AS DOUBLE) AS goals_for,
        try_cast(regexp_extract(result, '([0-9]+)[–-]([0-9]+)', 2) AS DOUBLE) AS goals_against,
        if(starts_with(result, 'W'), 1, 0) AS win,
        if(goals_against = 0, 1, 0) AS clean_sheet,
        if(goals_against > 1, goals_against - 1, 0) AS conceded,
        if(position = 'GK', floor(coalesce(gk_saves, 0) / 3), 0) AS saves,
        if(started IN ('Y', 'Y*'), 1, 0) AS started_num,
        (CASE venue WHEN 'Home' THEN 1 WHEN 'Away' THEN 0 ELSE 0.5 END)::DOUBLE AS is_home
    FROM typed_versions
)
SELECT *,
    CASE WHEN competition = 'League' AND position_fantasy IS NOT NULL
        THEN coalesce(goals, 0) * [8, 6, 5, 4][slot]
            + coalesce(assists, 0) * [6, 4, 3, 3][slot]
            - coalesce(yellow_cards, 0)
            - coalesce(red_cards, 0) * 3
            + clean_sheet * [3, 3, 1, 0][slot]
            - conceded * [1, 1, 0, 0][slot]
            + started_num + win + saves
        ELSE 0
    END AS fantasy_points
FROM facts
