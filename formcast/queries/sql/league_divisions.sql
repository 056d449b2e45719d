-- Teams grouped by chains of league matches.
WITH RECURSIVE
    links AS (
        SELECT team, opponent AS other FROM team_matches
        UNION
        SELECT opponent, team FROM team_matches
    ),
    reach AS (
        SELECT team, team AS other FROM links
        UNION
        SELECT reach.team, links.other FROM reach JOIN links ON links.team = reach.other
    )
SELECT team, min(other) AS division, count(*) AS division_size FROM reach GROUP BY team
