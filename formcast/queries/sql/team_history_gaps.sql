-- The league matches that only the other side reports.
WITH gaps AS (
    SELECT other.opponent AS team, other.date, min(other.team) AS reported_by
    FROM team_matches other
    ANTI JOIN team_matches own ON own.team = other.opponent AND own.date = other.date
    GROUP BY other.opponent, other.date
)
SELECT *,
    (SELECT max(date) FROM team_matches m WHERE m.team = g.team AND m.date < g.date) AS previous_date,
    (SELECT min(date) FROM team_matches m WHERE m.team = g.team AND m.date > g.date) AS next_date
FROM gaps g
