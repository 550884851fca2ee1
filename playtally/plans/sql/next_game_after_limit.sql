WITH reached AS (
    SELECT user_id, game_id, play_date, list(began_at ORDER BY began_at)[60] AS reached_at,
           count(*) - 60 AS minutes_after
    FROM (SELECT user_id, game_id, play_date, clock_minute, min(event_time) AS began_at FROM kept_events GROUP BY ALL)
    GROUP BY user_id, game_id, play_date
    HAVING count(*) >= 60
)
SELECT r.*, e.game_id AS next_game_id, e.event_time AS next_event_time
FROM reached r
LEFT JOIN kept_events e
       ON e.user_id = r.user_id AND e.play_date = r.play_date AND e.game_id <> r.game_id AND e.event_time > r.reached_at
QUALIFY row_number() OVER (PARTITION BY r.user_id, r.game_id, r.play_date ORDER BY e.event_time, e.game_id) = 1
