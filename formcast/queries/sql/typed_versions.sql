-- Stored and scraped rows with dates and statistics typed.
WITH parsed AS (
    SELECT *, list_transform(
        [
            minutes, goals, assists, shots, xg, yellow_cards, red_cards, gk_shots_against,
            gk_goals_against, gk_saves, gk_save_pct, gk_clean_sheet
        ],
        lambda cell: CASE
            WHEN regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE)
        END
    ) AS numbers
    FROM log_versions
)
SELECT * EXCLUDE (numbers) REPLACE (
    CASE WHEN regexp_full_match(date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(date) >= '0001'
        THEN try_cast(trim(date) AS DATE)
    END AS date,
    numbers[1] AS minutes,
    numbers[2] AS goals,
    numbers[3] AS assists,
    numbers[4] AS shots,
    numbers[5] AS xg,
    numbers[6] AS yellow_cards,
    numbers[7] AS red_cards,
    numbers[8] AS gk_shots_against,
    numbers[9] AS gk_goals_against,
    numbers[10] AS gk_saves,
    numbers[11] AS gk_save_pct,
    numbers[12] AS gk_clean_sheet
)
FROM parsed
