-- The logs with ids restored, spellings unified, repeats removed and conflicts put to the vote.
WITH
    respelled AS (
        SELECT logs.* REPLACE (
            coalesce(logs.player_id, ids.player_id) AS player_id,
            coalesce(logs.match_id, ids.match_id) AS match_id,
            own.canonical_team AS team,
            coalesce(other.canonical_team, logs.opponent) AS opponent
        )
        FROM match_logs logs
        LEFT JOIN repair_log_keys ids USING (ingest_seq)
        LEFT JOIN team_name_aliases own ON own.team = logs.team
        LEFT JOIN team_name_aliases other ON other.team = logs.opponent
    ),
    kept AS (
        SELECT * FROM respelled
        QUALIFY player_id IS NULL OR match_id IS NULL
            OR ingest_seq = max(ingest_seq) OVER (PARTITION BY player_id, match_id)
    ),
    ballots AS (
        SELECT kept.match_id, kept.team, ingest_seq,
            unnest(['date', 'opponent', 'venue', 'result']) AS subject,
            unnest([if(typed.date IS NULL, NULL, kept.date), kept.opponent, kept.venue, kept.result]) AS vote
        FROM kept JOIN typed_logs typed USING (ingest_seq)
    ),
    winners AS (
        SELECT match_id, team, subject, vote FROM ballots WHERE vote IS NOT NULL
        GROUP BY match_id, team, subject, vote
        QUALIFY row_number() OVER (
            PARTITION BY match_id, team, subject ORDER BY count(*) DESC, max(ingest_seq) DESC
        ) = 1
    ),
    usual AS (SELECT match_id, team, map(list(subject), list(vote)) AS votes FROM winners GROUP BY ALL),
    mended AS (
        SELECT kept.* REPLACE (
            coalesce(votes['date'], date) AS date,
            coalesce(votes['opponent'], opponent) AS opponent,
            coalesce(votes['venue'], venue) AS venue,
            coalesce(votes['result'], result) AS result
        )
        FROM kept LEFT JOIN usual USING (match_id, team)
    )
SELECT mended.*, concat_ws(
    ',',
    if(mended.player_id IS DISTINCT FROM logs.player_id, 'player_id', NULL),
    if(mended.date IS DISTINCT FROM logs.date, 'date', NULL),
    if(mended.venue IS DISTINCT FROM logs.venue, 'venue', NULL),
    if(mended.result IS DISTINCT FROM logs.result, 'result', NULL),
    if(mended.team IS DISTINCT FROM logs.team, 'team', NULL),
    if(mended.opponent IS DISTINCT FROM logs.opponent, 'opponent', NULL),
    if(mended.match_id IS DISTINCT FROM logs.match_id, 'match_id', NULL)
) AS changed_columns
FROM mended JOIN match_logs logs USING (ingest_seq)
