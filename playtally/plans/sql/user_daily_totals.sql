SELECT user_id, play_date, sum(distinct_minutes)::BIGINT AS total_play_time,
       count(*) FILTER (distinct_minutes > 0) AS games_played, max(distinct_minutes)::BIGINT AS longest_game_time,
       greatest(120 - total_play_time, 0) AS minutes_left
FROM daily_play_time
GROUP BY user_id, play_date
