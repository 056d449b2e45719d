-- The days of the next fixtures as one line.
SELECT coalesce(string_agg(day, ', ' ORDER BY day), '') AS fixture_label
FROM (SELECT DISTINCT fixture_date::VARCHAR AS day FROM next_fixture)
