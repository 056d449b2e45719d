-- A row per stored row and fault.
WITH checked AS (
    SELECT ingest_seq, unnest([
        if(raw.player_id IS NULL, 'no_player_id', NULL),
        if(raw.match_id IS NULL, 'no_match_id', NULL),
        if(raw.season IS NULL, 'no_season', NULL),
        if(raw.team IS NULL, 'no_team', NULL),
        if(raw.opponent IS NULL, 'no_opponent', NULL),
        if(t.date IS NULL, 'bad_date', NULL),
        if(list_count([
            raw.minutes, raw.goals, raw.assists, raw.shots, raw.xg, raw.yellow_cards,
            raw.red_cards, raw.gk_shots_against, raw.gk_goals_against, raw.gk_saves,
            raw.gk_save_pct, raw.gk_clean_sheet
        ]) > list_count([
            t.minutes, t.goals, t.assists, t.shots, t.xg, t.yellow_cards, t.red_cards,
            t.gk_shots_against, t.gk_goals_against, t.gk_saves, t.gk_save_pct, t.gk_clean_sheet
        ]), 'bad_number', NULL),
        if(t.goals_for IS NULL, 'bad_score', NULL),
        if(raw.position IS NOT NULL AND t.position_fantasy IS NULL, 'unknown_position', NULL),
        if(ingest_seq NOT IN (SELECT ingest_seq FROM dedup_logs), 'superseded', NULL)
    ]) AS fault
    FROM match_logs raw JOIN scored_logs t USING (ingest_seq)
)
SELECT * FROM checked WHERE fault IS NOT NULL
