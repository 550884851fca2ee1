SELECT user_id, game_id, play_date,
       last(distinct_minutes ORDER BY update_id NULLS FIRST) AS distinct_minutes,
       first(window_start ORDER BY update_id NULLS FIRST) AS window_start,
       first(window_end ORDER BY update_id NULLS FIRST) AS window_end,
       max(update_id) AS last_update_id
FROM (SELECT * FROM kept_updates UNION ALL BY NAME SELECT * FROM daily_play_time)
GROUP BY user_id, game_id, play_date
