-- The players whose team has a fixture left.
SELECT player_id, player, team FROM latest_player_state SEMI JOIN next_fixture USING (team)
