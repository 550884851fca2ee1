SELECT date_trunc('hour', requested_at) AS hour_start, game_id, count(*) AS requests,
       count(*) FILTER (current_game_time >= 60) AS at_game_limit,
       count(*) FILTER (total_play_time >= 120) AS at_total_limit,
       count(*) FILTER (current_game_time >= 60 OR total_play_time >= 120) AS denied, denied / requests AS denial_rate
FROM judged_checks
GROUP BY hour_start, game_id
