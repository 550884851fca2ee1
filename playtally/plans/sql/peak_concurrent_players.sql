SELECT game_id, play_date, max(players) AS peak_players,
       first(clock_minute ORDER BY players DESC, clock_minute) AS peak_minute,
       sum(players)::BIGINT AS player_minutes, sum(players) / 1440 AS mean_players
FROM (SELECT game_id, play_date, clock_minute, count(DISTINCT user_id) AS players FROM kept_events GROUP BY ALL)
GROUP BY game_id, play_date
