WITH arrivals AS (
    SELECT *, max(event_time) OVER (PARTITION BY partition_no ORDER BY record_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
    FROM parsed_records
    WHERE reason IS NULL
), recounted AS (
    SELECT user_id, game_id, play_date, count(DISTINCT clock_minute) AS new_minutes
    FROM arrivals
    GROUP BY user_id, game_id, play_date
    HAVING bool_or(seen_before >= play_date + INTERVAL 86405 SECOND)
)
SELECT user_id, game_id, play_date, distinct_minutes::BIGINT AS old_minutes, new_minutes
FROM recounted
LEFT JOIN daily_play_time USING (user_id, game_id, play_date)
WHERE distinct_minutes IS NULL OR distinct_minutes < new_minutes
