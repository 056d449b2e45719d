-- Team names grouped by having played the same side of a match.
WITH RECURSIVE
    spelled AS (SELECT team, count(*) AS n_rows FROM match_logs WHERE team IS NOT NULL GROUP BY team),
    sides AS (SELECT DISTINCT team, match_id, opponent FROM match_logs WHERE team IS NOT NULL),
    links AS (
        SELECT DISTINCT a.team, b.team AS other FROM sides a JOIN sides b USING (match_id, opponent)
    ),
    reach AS (
        SELECT team, team AS other FROM spelled
        UNION
        SELECT reach.team, links.other FROM reach JOIN links ON links.team = reach.other
    )
SELECT own.team, own.n_rows,
    first(twin.team ORDER BY twin.n_rows DESC, twin.team) AS canonical_team,
    count(*) AS spellings
FROM reach
JOIN spelled own ON own.team = reach.team
JOIN spelled twin ON twin.team = reach.other
GROUP BY own.team, own.n_rows
