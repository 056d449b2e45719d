-- Each player's means over the previous 3, 5 and 10 rows.
SELECT ingest_seq, player_id, date,
    if(player_id IS NULL, NULL, avg(fantasy_points) OVER last3) AS fantasy_points_roll3,
    if(player_id IS NULL, NULL, avg(goals) OVER last3) AS goals_roll3,
    if(player_id IS NULL, NULL, avg(assists) OVER last3) AS assists_roll3,
    if(player_id IS NULL, NULL, avg(minutes) OVER last3) AS minutes_roll3,
    if(player_id IS NULL, NULL, avg(shots) OVER last3) AS shots_roll3,
    if(player_id IS NULL, NULL, avg(xg) OVER last3) AS xg_roll3,
    if(player_id IS NULL, NULL, avg(gk_saves) OVER last3) AS gk_saves_roll3,
    if(player_id IS NULL, NULL, avg(gk_save_pct) OVER last3) AS gk_save_pct_roll3,
    if(player_id IS NULL, NULL, avg(started_num) OVER last3) AS started_num_roll3,
    if(player_id IS NULL, NULL, avg(fantasy_points) OVER last5) AS fantasy_points_roll5,
    if(player_id IS NULL, NULL, avg(goals) OVER last5) AS goals_roll5,
    if(player_id IS NULL, NULL, avg(assists) OVER last5) AS assists_roll5,
    if(player_id IS NULL, NULL, avg(minutes) OVER last5) AS minutes_roll5,
    if(player_id IS NULL, NULL, avg(shots) OVER last5) AS shots_roll5,
    if(player_id IS NULL, NULL, avg(xg) OVER last5) AS xg_roll5,
    if(player_id IS NULL, NULL, avg(gk_saves) OVER last5) AS gk_saves_roll5,
    if(player_id IS NULL, NULL, avg(gk_save_pct) OVER last5) AS gk_save_pct_roll5,
    if(player_id IS NULL, NULL, avg(started_num) OVER last5) AS started_num_roll5,
    if(player_id IS NULL, NULL, avg(fantasy_points) OVER last10) AS fantasy_points_roll10,
    if(player_id IS NULL, NULL, avg(goals) OVER last10) AS goals_roll10,
    if(player_id IS NULL, NULL, avg(assists) OVER last10) AS assists_roll10,
    if(player_id IS NULL, NULL, avg(minutes) OVER last10) AS minutes_roll10,
    if(player_id IS NULL, NULL, avg(shots) OVER last10) AS shots_roll10,
    if(player_id IS NULL, NULL, avg(xg) OVER last10) AS xg_roll10,
    if(player_id IS NULL, NULL, avg(gk_saves) OVER last10) AS gk_saves_roll10,
    if(player_id IS NULL, NULL, avg(gk_save_pct) OVER last10) AS gk_save_pct_roll10,
    if(player_id IS NULL, NULL, avg(started_num) OVER last10) AS started_num_roll10
FROM zero_filled_logs
WINDOW
    career AS (PARTITION BY player_id ORDER BY date NULLS LAST, ingest_seq),
    last3 AS (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last5 AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    last10 AS (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
