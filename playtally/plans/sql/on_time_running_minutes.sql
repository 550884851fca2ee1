WITH on_time AS (
    SELECT user_id, game_id, record_time::DATE AS play_date, local_minute
    FROM parsed_records
    WHERE reason IS NULL
    QUALIFY max(record_time::DATE) OVER (PARTITION BY partition_no ORDER BY record_offset) = record_time::DATE
)
SELECT user_id, game_id, play_date, count(DISTINCT local_minute) AS distinct_minutes,
       play_date::TIMESTAMP AS window_start, play_date + INTERVAL 24 HOUR AS window_end
FROM on_time
GROUP BY user_id, game_id, play_date
