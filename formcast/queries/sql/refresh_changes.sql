-- What a merge would do with each scraped key.
WITH best AS (
    SELECT origin, ingest_seq
    FROM log_versions
    QUALIFY row_number() OVER (
        PARTITION BY origin, player_id, match_id
        ORDER BY season DESC NULLS FIRST, date DESC NULLS FIRST, player DESC NULLS FIRST,
            batch_id DESC, ingest_seq DESC
    ) = 1
),
contenders AS (SELECT * FROM typed_versions SEMI JOIN best USING (origin, ingest_seq)),
n AS (SELECT * FROM contenders WHERE origin = 'batch'),
s AS (SELECT * FROM contenders WHERE origin = 'stored'),
compared AS (
    SELECT n.ingest_seq AS batch_seq, n.player_id, n.match_id, s.ingest_seq AS stored_seq,
        concat_ws(
            ',',
            if(n.player IS DISTINCT FROM s.player, 'player', NULL),
            if(n.player_id IS DISTINCT FROM s.player_id, 'player_id', NULL),
            if(n.player_slug IS DISTINCT FROM s.player_slug, 'player_slug', NULL),
            if(n.player_url IS DISTINCT FROM s.player_url, 'player_url', NULL),
            if(n.season IS DISTINCT FROM s.season, 'season', NULL),
            if(n.date IS DISTINCT FROM s.date, 'date', NULL),
            if(n.day IS DISTINCT FROM s.day, 'day', NULL),
            if(n.competition IS DISTINCT FROM s.competition, 'competition', NULL),
            if(n.round IS DISTINCT FROM s.round, 'round', NULL),
            if(n.venue IS DISTINCT FROM s.venue, 'venue', NULL),
            if(n.result IS DISTINCT FROM s.result, 'result', NULL),
            if(n.team IS DISTINCT FROM s.team, 'team', NULL),
            if(n.opponent IS DISTINCT FROM s.opponent, 'opponent', NULL),
            if(n.started IS DISTINCT FROM s.started, 'started', NULL),
            if(n.position IS DISTINCT FROM s.position, 'position', NULL),
            if(n.minutes IS DISTINCT FROM s.minutes, 'minutes', NULL),
            if(n.goals IS DISTINCT FROM s.goals, 'goals', NULL),
            if(n.assists IS DISTINCT FROM s.assists, 'assists', NULL),
            if(n.shots IS DISTINCT FROM s.shots, 'shots', NULL),
            if(n.xg IS DISTINCT FROM s.xg, 'xg', NULL),
            if(n.yellow_cards IS DISTINCT FROM s.yellow_cards, 'yellow_cards', NULL),
            if(n.red_cards IS DISTINCT FROM s.red_cards, 'red_cards', NULL),
            if(n.gk_shots_against IS DISTINCT FROM s.gk_shots_against, 'gk_shots_against', NULL),
            if(n.gk_goals_against IS DISTINCT FROM s.gk_goals_against, 'gk_goals_against', NULL),
            if(n.gk_saves IS DISTINCT FROM s.gk_saves, 'gk_saves', NULL),
            if(n.gk_save_pct IS DISTINCT FROM s.gk_save_pct, 'gk_save_pct', NULL),
            if(n.gk_clean_sheet IS DISTINCT FROM s.gk_clean_sheet, 'gk_clean_sheet', NULL),
            if(n.match_url IS DISTINCT FROM s.match_url, 'match_url', NULL),
            if(n.match_id IS DISTINCT FROM s.match_id, 'match_id', NULL)
        ) AS changes
    FROM n LEFT JOIN s ON n.player_id = s.player_id AND n.match_id IS NOT DISTINCT FROM s.match_id
)
SELECT batch_seq, player_id, match_id, stored_seq,
    CASE
        WHEN stored_seq IS NULL THEN 'inserted'
        WHEN changes = '' THEN 'unchanged'
        WHEN stored_seq IN (SELECT ingest_seq FROM upsert_logs WHERE origin = 'stored') THEN 'rejected'
        ELSE 'updated'
    END AS outcome,
    if(stored_seq IS NULL, NULL, changes) AS changed_columns
FROM compared
