WITH in_force AS (
    SELECT request_id, u.game_id, bool_or(u.game_id = r.game_id) AS is_requested,
           arg_max(distinct_minutes, update_id) AS minutes
    FROM limit_checks r
    LEFT JOIN kept_updates u ON u.user_id = r.user_id AND u.play_date = r.as_of_date AND u.emitted_at <= r.requested_at
    GROUP BY request_id, u.game_id
)
SELECT request_id, coalesce(sum(minutes) FILTER (is_requested), 0)::BIGINT AS current_game_time,
       coalesce(sum(minutes), 0)::BIGINT AS total_play_time,
       current_game_time < 60 AND total_play_time < 120 AS can_play
FROM in_force
GROUP BY request_id
