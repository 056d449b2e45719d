-- The scored logs with 0 for the missing statistics that feed form.
SELECT * REPLACE (
    coalesce(minutes, 0) AS minutes,
    coalesce(goals, 0) AS goals,
    coalesce(assists, 0) AS assists,
    coalesce(shots, 0) AS shots,
    coalesce(xg, 0) AS xg,
    coalesce(gk_saves, 0) AS gk_saves,
    coalesce(gk_save_pct, 0) AS gk_save_pct
)
FROM scored_logs
