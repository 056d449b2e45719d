-- The fixtures between named teams from the snapshot day on.
SELECT * REPLACE (try_cast(trim(date) AS DATE) AS date)
FROM fixtures
WHERE team IS NOT NULL AND opponent IS NOT NULL
    AND regexp_full_match(fixtures.date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
    AND try_cast(trim(fixtures.date) AS DATE) >= DATE '2026-01-25'
