-- The statistics as numbers, with 0 for missing ones that feed form.
SELECT
    ingest_seq,
    coalesce(minutes, 0) AS minutes,
    coalesce(goals, 0) AS goals,
    coalesce(assists, 0) AS assists,
    coalesce(shots, 0) AS shots,
    coalesce(xg, 0) AS xg,
    yellow_cards,
    red_cards,
    gk_shots_against,
    gk_goals_against,
    coalesce(gk_saves, 0) AS gk_saves,
    coalesce(gk_save_pct, 0) AS gk_save_pct,
    gk_clean_sheet
FROM typed_logs
