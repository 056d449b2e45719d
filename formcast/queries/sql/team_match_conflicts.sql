-- The days on which a team has several accounts of a league match.
WITH days AS (
    SELECT team, date,
        count(*) AS variants,
        count(DISTINCT opponent) AS opponents,
        count(DISTINCT venue) + max(if(venue IS NULL, 1, 0)) AS venues,
        count(DISTINCT result) AS results
    FROM team_matches
    GROUP BY team, date
    HAVING count(*) > 1
)
SELECT *,
    (SELECT count(*) FROM typed_logs t WHERE t.date = d.date AND t.team = d.team) AS own_rows,
    (SELECT count(*) FROM typed_logs t WHERE t.date = d.date AND t.opponent = d.team) AS opposing_rows
FROM days d
