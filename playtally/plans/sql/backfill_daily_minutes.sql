SELECT user_id, game_id, play_date, count(DISTINCT clock_minute) AS distinct_minutes,
       play_date + INTERVAL 7 HOUR AS window_start, play_date + INTERVAL 31 HOUR AS window_end,
       play_date + INTERVAL 1 DAY <= (SELECT max(event_time) FROM kept_events) - INTERVAL 5 SECOND AS is_closed
FROM kept_events
GROUP BY user_id, game_id, play_date
