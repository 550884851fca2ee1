SELECT 'user_game_time:' || user_id || ':' || game_id || ':' || play_date AS cache_key,
       json_object('user_id', user_id, 'game_id', game_id, 'distinct_minutes', distinct_minutes)::VARCHAR
           AS cache_value,
       play_date + INTERVAL 36 HOUR AS expires_at, user_id, game_id, distinct_minutes::BIGINT AS distinct_minutes
FROM daily_play_time
WHERE play_date = (SELECT max(play_date) FROM daily_play_time)
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY user_id) = 1
