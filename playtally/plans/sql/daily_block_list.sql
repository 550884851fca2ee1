SELECT user_id, play_date, sum(distinct_minutes)::BIGINT AS total_play_time,
       sum(distinct_minutes) >= 120 AS all_games_blocked,
       coalesce(list(game_id ORDER BY game_id) FILTER (distinct_minutes >= 60), []) AS games_at_limit
FROM daily_play_time
GROUP BY user_id, play_date
HAVING sum(distinct_minutes) >= 120 OR max(distinct_minutes) >= 60
