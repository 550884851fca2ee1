WITH pauses AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id, game_id ORDER BY event_time)
                           + INTERVAL 5 MINUTE AS after_pause
    FROM (SELECT DISTINCT user_id, game_id, event_time, clock_minute FROM kept_events)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id, game_id ORDER BY event_time) AS session_no
    FROM pauses
)
SELECT user_id, game_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(DISTINCT clock_minute) AS active_minutes,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS elapsed_seconds
FROM numbered
GROUP BY user_id, game_id, session_no
