-- Each active player's next fixture.
SELECT player_id, team, fixture_date, next_opponent, next_venue, fixture_is_home AS is_home
FROM latest_player_state JOIN next_fixture USING (team)
