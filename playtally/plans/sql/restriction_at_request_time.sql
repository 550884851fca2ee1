WITH minutes AS (
    SELECT user_id, game_id, play_date, clock_minute, min(event_time) AS began_at FROM kept_events GROUP BY ALL
)
SELECT request_id, r.user_id, r.game_id, count(*) FILTER (m.game_id = r.game_id) AS current_game_time,
       count(m.game_id) AS total_play_time, current_game_time < 60 AND total_play_time < 120 AS can_play
FROM limit_checks r
LEFT JOIN minutes m ON m.user_id = r.user_id AND m.play_date = r.as_of_date AND m.began_at <= r.requested_at
GROUP BY request_id, r.user_id, r.game_id
