SELECT user_id, play_date, sum(games)::BIGINT AS summed_minutes, count(*) AS clock_minutes,
       count(*) FILTER (games > 1) AS overlap_minutes, max(games) AS most_games_at_once,
       summed_minutes >= 120 AND clock_minutes < 120 AS blocked_by_overlap
FROM (SELECT user_id, play_date, clock_minute, count(DISTINCT game_id) AS games FROM kept_events GROUP BY ALL)
GROUP BY user_id, play_date
HAVING overlap_minutes > 0
