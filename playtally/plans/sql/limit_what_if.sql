WITH candidates AS (
    SELECT game_limit, unnest([60, 120, 180, 240]) AS total_limit FROM (SELECT unnest([30, 60, 90, 120]) AS game_limit)
)
SELECT game_limit, total_limit,
       (SELECT count(*) FROM judged_checks) AS requests,
       count(request_id) AS denied_requests, count(DISTINCT user_id) AS denied_users,
       count(*) FILTER (current_game_time < game_limit) AS denied_by_total_only
FROM candidates
LEFT JOIN judged_checks ON current_game_time >= game_limit OR total_play_time >= total_limit
GROUP BY game_limit, total_limit
