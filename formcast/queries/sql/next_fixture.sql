-- Each team's next fixture.
SELECT team,
    min(date) AS fixture_date,
    first(opponent ORDER BY date, ingest_seq) AS next_opponent,
    first(venue ORDER BY date, ingest_seq) FILTER (venue IS NOT NULL) AS next_venue,
    (CASE next_venue WHEN 'Home' THEN 1 WHEN 'Away' THEN 0 ELSE 0.5 END)::DOUBLE AS fixture_is_home
FROM filter_from_date
GROUP BY team
