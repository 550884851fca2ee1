SELECT play_date, count(*) AS stored_rows, count(DISTINCT user_id) AS users, count(DISTINCT game_id) AS games,
       sum(distinct_minutes)::BIGINT AS total_minutes,
       min(window_start) AS first_window_start, max(window_end) AS last_window_end
FROM daily_play_time
GROUP BY play_date
