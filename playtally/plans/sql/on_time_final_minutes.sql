WITH arrivals AS (
    SELECT *, play_date + INTERVAL 86405 SECOND AS closes_at, max(event_time) OVER () AS latest,
           max(event_time) OVER (PARTITION BY partition_no ORDER BY record_offset) AS seen
    FROM parsed_records
    WHERE reason IS NULL
)
SELECT user_id, game_id, play_date, count(DISTINCT clock_minute) AS distinct_minutes,
       play_date + INTERVAL 7 HOUR AS window_start, play_date + INTERVAL 31 HOUR AS window_end
FROM arrivals
WHERE seen < closes_at AND closes_at <= latest
GROUP BY user_id, game_id, play_date
