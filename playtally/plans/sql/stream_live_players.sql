WITH placed AS (
    SELECT *, clock_minute - to_minutes(minute(event_time) % 5 + unnest([0, 5, 10])) AS window_start FROM kept_events
)
SELECT game_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(DISTINCT user_id) AS players,
       count(DISTINCT (user_id, clock_minute)) AS player_minutes
FROM placed
GROUP BY game_id, window_start
