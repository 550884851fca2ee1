-- Each valid limit check with the stored minutes of its user and date.
SELECT r.request_id, r.user_id, r.game_id, r.as_of_date, r.requested_at,
       coalesce(sum(d.distinct_minutes) FILTER (d.game_id = r.game_id), 0)::BIGINT AS current_game_time,
       coalesce(sum(d.distinct_minutes), 0)::BIGINT AS total_play_time
FROM (SELECT DISTINCT * FROM service_requests WHERE endpoint = 'restriction' AND game_id IS NOT NULL) r
LEFT JOIN daily_play_time d ON d.user_id = r.user_id AND d.play_date = r.as_of_date
GROUP BY ALL
