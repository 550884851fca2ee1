WITH minutes AS (
    SELECT user_id, game_id, play_date, clock_minute, min(event_time) AS began_at FROM kept_events GROUP BY ALL
)
(SELECT user_id, play_date, 'game' AS limit_kind, game_id, began_at AS reached_at
 FROM minutes
 QUALIFY row_number() OVER (PARTITION BY user_id, play_date, game_id ORDER BY began_at) = 60)
UNION ALL
(SELECT user_id, play_date, 'total', NULL, began_at
 FROM minutes
 QUALIFY row_number() OVER (PARTITION BY user_id, play_date ORDER BY began_at) = 120)
