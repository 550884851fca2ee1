WITH counts AS (
    SELECT user_id, game_id, record_time::DATE AS play_date, count(DISTINCT local_minute) AS minutes
    FROM parsed_records
    WHERE reason IS NULL
    GROUP BY user_id, game_id, record_time::DATE
)
SELECT user_id, game_id, play_date, coalesce(minutes, distinct_minutes) AS distinct_minutes,
       coalesce(window_start, play_date::TIMESTAMP) AS window_start,
       coalesce(window_end, play_date + INTERVAL 1 DAY) AS window_end
FROM daily_play_time
FULL JOIN counts USING (user_id, game_id, play_date)
